"""Reusable cleansing rules, each a narrow DataFrame transformation.

Rules that look at one row are plain column expressions and add no shuffle.
:func:`keep_latest` filters on a row number, which Catalyst turns into a
per-partition group limit before the shuffle, so a key holding a large share
of the rows is cut down map-side; :func:`close_validity` looks one version
ahead within range slices rather than whole keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.exprs import map_codes
from ledgerline.operators.sequence import next_in_sequence


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    latest_by: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Drop rows with a NULL key, then keep one row per key: the newest by ``latest_by``.

    A NULL ``latest_by`` loses to any value. Remaining ties go to the row that
    is smallest on ``tie_break`` (ascending, NULL first), so exact repeats
    collapse to one row and the choice is deterministic.
    """
    order = [F.col(latest_by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]
    ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    kept = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df.dropna(subset=list(keys))
    return kept.withColumn("_rank", ranked).where(F.col("_rank") == 1).drop("_rank")


def stamp_load_time(df: DataFrame, load_time: str, name: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp column every silver row carries."""
    return df.withColumn(name, F.lit(load_time).cast("timestamp_ntz"))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str] | Sequence[tuple[Sequence[str], str]],
    default: str | Column = "n/a",
) -> DataFrame:
    """Replace a code column by its label (value trimmed and upper-cased before lookup)."""
    return df.withColumn(col, map_codes(col, mapping, default))


# Code lists of the source systems.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
GENDER_CODES = {"F": "Female", "M": "Male"}
GENDER_TEXT = [(("F", "FEMALE"), "Female"), (("M", "MALE"), "Male")]
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}


def category_id(key: str) -> Column:
    """Category id of a product key: its first five characters with ``-`` turned into ``_``."""
    return F.translate(F.substring(F.col(key), 1, 5), "-", "_")


def product_number(key: str) -> Column:
    """Product number of a product key: everything from the seventh character (empty if shorter)."""
    return F.expr(f"substring(`{key}`, 7)")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column; other values (negatives included) are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def close_validity(df: DataFrame, key: str, start: str, tie_break: str, name: str) -> DataFrame:
    """Add ``name``: the end of each version's validity, the next version's start minus one day.

    Versions of the same ``key`` are ordered by ``start`` then ``tie_break``;
    the last one gets NULL. Any end date sent by the source is ignored. A key
    with very many versions is spread over several tasks
    (:func:`~ledgerline.operators.sequence.next_in_sequence`).
    """
    following = next_in_sequence(df, key, [start, tie_break], start, "_next_start")
    return following.withColumn(name, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")


def parse_int_date(c: str) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL if NULL, 0, not 8 characters or no calendar date.

    Year, month and day are taken apart arithmetically and the day is checked
    against the month's length, which gives the same dates as parsing the
    decimal text with the pattern but stays in generated code.
    """
    v = F.col(c)
    year, month, day = F.call_function("div", v, F.lit(10000)), F.call_function("div", v, F.lit(100)) % 100, v % 100
    eight_digits = v.between(10000000, 99999999) & month.between(1, 12)
    first = F.when(eight_digits, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, (day - 1).cast("int")))


def repaired_amount(sales: str, qty: str, price: str) -> Column:
    """Line amount: ``|qty| * |price|`` when the raw amount is missing, not positive or
    inconsistent with quantity times price; otherwise ``|amount|``."""
    s, q, p = F.col(sales).cast("long"), F.col(qty).cast("long"), F.col(price).cast("long")
    broken = s.isNull() | (s <= 0) | (s != q * p)
    return F.when(broken, F.abs(q) * F.abs(p)).otherwise(F.abs(s)).cast("int")


def repaired_price(sales: str, qty: str, price: str) -> Column:
    """Unit price: ``|amount| / |qty|`` truncated when the raw price is missing or not
    positive (NULL if the quantity is 0 or NULL); otherwise the raw price.

    Reads the raw amount, not the repaired one.
    """
    s, q, p = F.col(sales).cast("long"), F.col(qty).cast("long"), F.col(price)
    derived = F.call_function("div", F.abs(s), F.nullif(F.abs(q), F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived.cast("int")).otherwise(p)


def strip_prefix(c: str, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any letter case; other values unchanged."""
    n = len(prefix)
    return F.when(F.upper(F.substring(F.col(c), 1, n)) == prefix.upper(), F.expr(f"substring(`{c}`, {n + 1})")).otherwise(
        F.col(c)
    )


def null_after(c: str, as_of: str) -> Column:
    """NULL for dates later than ``as_of``; earlier dates, however old, are kept."""
    return F.when(F.col(c) > F.lit(as_of).cast("date"), F.lit(None).cast("date")).otherwise(F.col(c))


def remove_chars(c: str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(F.col(c), chars, "")


def normalise_country(c: str) -> Column:
    """Country names from mixed codes: DE and US/USA to names, blank or NULL to ``n/a``,
    anything else trimmed with its letter case kept."""
    t = F.trim(F.col(c))
    u = F.upper(t)
    return (
        F.when(u == "DE", F.lit("Germany"))
        .when(u.isin("US", "USA"), F.lit("United States"))
        .when(t.isNull() | (t == ""), F.lit("n/a"))
        .otherwise(t)
    )
