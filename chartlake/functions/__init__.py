"""Column expressions built from Spark's own functions (JVM-side, codegen'd)."""

from chartlake.functions.parse import (
    cast_measure,
    is_decimal,
    is_int32,
    is_int64,
    is_iso_day,
    lenient_year,
    parse_date_lenient,
    parse_date_strict,
    parse_decimal,
    year_of,
)
from chartlake.functions.regions import (
    argmax_label,
    argmin_label,
    strongest_region,
    weakest_region,
)
from chartlake.functions.sums import exact_sum
from chartlake.functions.text import key_text, normalize_text, strip_white, title_key

__all__ = [
    "argmax_label",
    "argmin_label",
    "cast_measure",
    "exact_sum",
    "is_decimal",
    "is_int32",
    "is_int64",
    "is_iso_day",
    "key_text",
    "lenient_year",
    "normalize_text",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_decimal",
    "strip_white",
    "strongest_region",
    "title_key",
    "weakest_region",
    "year_of",
]
