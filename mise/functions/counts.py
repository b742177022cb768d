"""Parsing of display counts such as ``3,568``, ``5.4``, ``2.1萬`` or ``74.7 萬次瀏覽``.

Arithmetic is done in decimals, so ``1.13`` becomes exactly 11,300 (a double would
give 11,299 after truncation).  Unparseable text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.functions.text import trim_ws

TEN_THOUSAND = "萬"
_DEC = "decimal(38,6)"


def _times_10k(num: Column) -> Column:
    return (num.try_cast(_DEC) * F.lit(10000)).cast("bigint")


def parse_likes(c: Column) -> Column:
    """Likes: trim, drop commas; a trailing 萬 or any '.' means ×10,000; else an integer."""
    s = F.regexp_replace(trim_ws(c), ",", "")
    digits = F.regexp_extract(s, r"^([0-9]+(?:\.[0-9]+)?)萬$", 1)
    return (
        F.when(s.endswith(TEN_THOUSAND), F.when(digits != "", _times_10k(digits)))
        .when(s.contains("."), F.when(s.rlike(r"^[0-9]*\.[0-9]+$|^[0-9]+\.[0-9]*$"), _times_10k(s)))
        .otherwise(F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint")))
    )


def parse_views(c: Column) -> Column:
    """Views: first space-separated token without commas; ×10,000 if the second starts with 萬."""
    parts = F.split(c, " ")
    first = F.regexp_replace(F.get(parts, 0), ",", "")
    second = F.get(parts, 1)
    numeric = first.rlike(r"^[0-9]+(\.[0-9]+)?$")
    return F.when(
        numeric,
        F.when(F.coalesce(second.startswith(TEN_THOUSAND), F.lit(False)), _times_10k(first))
        .otherwise(first.try_cast(_DEC).cast("bigint")),
    )
