"""Column expressions with exact, dialect-independent semantics.

The warehouse's business rules were written for an engine where integer
division truncates, date differences count calendar boundaries, text
concatenation treats NULL as empty and text keys match regardless of letter
case and trailing spaces. Spark's built-ins differ on each point, so every
such rule is spelled out once here and used everywhere else.
All helpers return JVM-side expressions; none introduces a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(numerator), F.nullif(_col(denominator), F.lit(0)))


def imean(c: ColumnOrName) -> Column:
    """Aggregate: mean of the non-NULL values, truncated toward zero to an integer."""
    return idiv(F.sum(_col(c)), F.count(_col(c)))


def calendar_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed from ``start`` to ``end`` (birthdays are ignored)."""
    return F.year(_col(end)) - F.year(_col(start))


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    return 12 * calendar_years(start, end) + F.month(_col(end)) - F.month(_col(start))


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate text, treating NULL parts as empty strings."""
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def text_key(c: ColumnOrName) -> Column:
    """Join key for text ids that compare equal ignoring letter case and trailing spaces.

    Leading spaces stay significant.
    """
    return F.upper(F.rtrim(_col(c)))


def map_codes(
    c: ColumnOrName,
    mapping: Mapping[str, str] | Sequence[tuple[Iterable[str], str]],
    default: ColumnOrName | str | None = "n/a",
    normalise: bool = True,
) -> Column:
    """Decode a code column with a lookup.

    ``mapping`` maps a code to its label, or lists ``(codes, label)`` pairs for
    synonyms. The value is trimmed and upper-cased first when ``normalise`` is
    set. ``default`` is a literal label, or a Column passed through unchanged.
    """
    value = F.upper(F.trim(_col(c))) if normalise else _col(c)
    pairs = (
        [((code,), label) for code, label in mapping.items()]
        if isinstance(mapping, Mapping)
        else [(tuple(codes), label) for codes, label in mapping]
    )
    expr = None
    for codes, label in pairs:
        cond = value.isin(*codes) if len(codes) > 1 else value == codes[0]
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if isinstance(default, Column):
        fallback = default
    else:
        fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def band(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label by the first rule whose condition holds; ``default`` otherwise (NULL included)."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals, as text plus ``%``.

    Trailing zeros and a trailing point are dropped (``50%``, ``12.5%``,
    ``0.07%``); a NULL share gives ``%``. Decimal arithmetic keeps the rounding
    exact for totals of any size.
    """
    numerator, divisor = _col(part).cast("decimal(28,0)"), F.nullif(_col(whole), F.lit(0)).cast("decimal(28,0)")
    # Twice the hundredths plus one half, cut to a whole number: rounded once, half away from zero.
    doubled = F.abs(numerator) * F.lit(20000) + F.abs(divisor)
    hundredths = (doubled - doubled % (F.abs(divisor) * 2)) / (F.abs(divisor) * 2)
    sign = F.when((numerator < 0) != (divisor < 0), F.lit(-1)).otherwise(F.lit(1))
    text = (sign * hundredths.cast("decimal(28,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return concat_text(text, F.lit("%"))
