"""Column expressions shared by every job."""

from ledgerline.functions.exprs import (
    band,
    calendar_months,
    calendar_years,
    concat_text,
    idiv,
    imean,
    map_codes,
    percent_text,
    text_key,
)

__all__ = [
    "band",
    "calendar_months",
    "calendar_years",
    "concat_text",
    "idiv",
    "imean",
    "map_codes",
    "percent_text",
    "text_key",
]
