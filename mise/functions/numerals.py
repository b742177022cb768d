"""Arabic numbers to Chinese numerals inside text, as a column expression.

Each maximal run of ASCII digits is replaced.  Values 0..9999 written without a
leading zero get the standard reading (4 四, 10 十, 15 十五, 101 一百零一,
110 一百一十, 1005 一千零五, 1200 一千二百): an inner run of zeros reads as one
零 and trailing zeros read as nothing.  Any other run (a leading zero, or five
or more digits) is read digit by digit (007 零零七).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese digits for 0..9, in order.
DIGITS = "零一二三四五六七八九"
# Place words for tens, hundreds and thousands.
TEN, HUNDRED, THOUSAND = "十", "百", "千"
# A run of ASCII digits or a run of anything else.
PIECES = r"[0-9]+|[^0-9]+"


def _digit(d: Column) -> Column:
    return F.substring(F.lit(DIGITS), d + 1, 1)


def read_number(run: Column) -> Column:
    """The Chinese reading of one run of ASCII digits."""
    q = F.lpad(run, 4, "0")
    a, b, c, d = (F.substring(q, i, 1).cast("int") for i in range(1, 5))
    thousands = F.when(a > 0, F.concat(_digit(a), F.lit(THOUSAND))).otherwise("")
    hundreds = (F.when(b > 0, F.concat(_digit(b), F.lit(HUNDRED)))
                .when((a > 0) & ((c > 0) | (d > 0)), F.lit(DIGITS[0])).otherwise(""))
    tens = (F.when((c == 1) & (a == 0) & (b == 0), F.lit(TEN))
            .when(c > 0, F.concat(_digit(c), F.lit(TEN)))
            .when((b > 0) & (d > 0), F.lit(DIGITS[0])).otherwise(""))
    units = F.when(d > 0, _digit(d)).otherwise("")
    standard = F.when(run == "0", F.lit(DIGITS[0])).otherwise(
        F.concat(thousands, hundreds, tens, units))
    digit_by_digit = F.translate(run, "0123456789", DIGITS)
    plain = (F.length(run) <= 4) & ((run == "0") | ~run.startswith("0"))
    return F.when(plain, standard).otherwise(digit_by_digit)


def spell_numbers(c: Column) -> Column:
    """Replace every run of ASCII digits in ``c`` by its Chinese reading."""
    pieces = F.regexp_extract_all(c, F.lit(PIECES), 0)
    spelled = F.transform(pieces, lambda p: F.when(p.rlike("^[0-9]"), read_number(p)).otherwise(p))
    return F.when(c.isNotNull(), F.array_join(spelled, ""))
