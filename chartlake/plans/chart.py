"""The two ways chart rows are made ready: preparing (keep all) and cleaning (drop).

Both accept the typed chart table or landed text records; text columns are
parsed on the way (measures as decimals, dates strictly when cleaning and
leniently when preparing), typed columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions.parse import parse_date_lenient, parse_date_strict, parse_decimal
from chartlake.functions.text import normalize_text
from chartlake.operators.cleaning import drop_incomplete, missing
from chartlake.schema import MEASURES, REGION_COLUMNS, REQUIRED


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _as_double(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_decimal(name)
    return F.col(name).cast("double")


def _year(df: DataFrame, name: str, strict: bool) -> Column:
    if _is_text(df, name):
        return F.year(parse_date_strict(name) if strict else parse_date_lenient(name))
    return F.year(F.col(name))


def prepare_sales(raw: DataFrame) -> DataFrame:
    """Every row kept; the five measures as doubles with null and NaN as 0;
    ``year`` appended: the calendar year of ``release_date`` (null if none).

    Measures are made numeric before filling, so a column that arrived as
    text is never filled and then sorted as text. critic_score is not filled
    and text is not normalized. One projection: no shuffle.
    """
    filled = {m: F.coalesce(F.nanvl(_as_double(raw, m), F.lit(0.0)), F.lit(0.0)) for m in MEASURES}
    out = raw.withColumns(filled)
    return out.withColumn("year", _year(raw, "release_date", strict=False))


def drop_reason(df: DataFrame) -> Column:
    """The first required column (title, total_sales, release_date, console,
    genre) that is null or NaN; null when the row is complete."""
    return F.coalesce(*[F.when(missing(df, c), F.lit(c)) for c in REQUIRED])


def clean_sales(raw: DataFrame) -> DataFrame:
    """Cleaning rules, in this order:

    1. drop rows missing title, total_sales, release_date, console or genre
       (null or NaN; blank text stays) - before any parsing, as pushed filters;
    2. null (and NaN) regional sales become 0;
    3. release_date (and last_update) parse strictly as yyyy-MM-dd when text;
    4. console and genre lower-cased, U+0020 spaces trimmed;
    5. ``release_year`` = calendar year of release_date;
    6. measures and critic_score forced to double (text read as decimals).

    A date or total that passes step 1 but fails to parse becomes null.
    Repeated rows and repeated keys stay. All steps collapse into one filter
    and one projection.
    """
    kept = drop_incomplete(raw, REQUIRED)
    regions = {}
    for c in REGION_COLUMNS:
        if _is_text(kept, c):
            regions[c] = F.coalesce(F.col(c), F.lit("0"))
        else:
            regions[c] = F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    out = kept.withColumns(regions)
    dates = {
        c: parse_date_strict(c)
        for c in ("release_date", "last_update")
        if c in out.columns and _is_text(out, c)
    }
    out = out.withColumns(dates)
    out = out.withColumns({"console": normalize_text("console"), "genre": normalize_text("genre")})
    out = out.withColumn("release_year", F.year(F.col("release_date")))
    casts = {c: _as_double(out, c) for c in MEASURES + ["critic_score"] if c in out.columns}
    return out.withColumns(casts)


def quarantine_sales(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, unchanged, with ``reason``: the first missing
    required column. Cleaned rows plus quarantined rows equal the input."""
    return raw.withColumn("reason", drop_reason(raw)).where(F.col("reason").isNotNull())
