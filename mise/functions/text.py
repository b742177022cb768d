"""Text cleaning expressions for Traditional Chinese recipe text.

Every function takes and returns a ``Column`` and is built from Spark SQL
built-ins, so it runs inside whole-stage code generation on the executors.
Patterns are Java regular expressions; ``\\p{L}`` and ``\\p{N}`` work on code
points, so supplementary characters (emoji, rare Han) count as one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms U+FF01..U+FF5E and their ASCII counterparts U+0021..U+007E,
# plus the ideographic space U+3000 -> U+0020 (95 characters in all).
FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94)) + "　"
HALF_WIDTH = "".join(chr(0x21 + i) for i in range(94)) + " "

# Unicode white space (the White_Space property): tabs and line breaks, space,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
ANY_SPACE = r"(?U)\s+"
# A character that is not a Unicode letter, number or underscore.
NON_WORD = r"[^\p{L}\p{N}_]"
ASCII_LETTERS = r"[A-Za-z]"
ASCII_DIGITS = r"[0-9]"
# Greedy bracket spans: first opening to last closing bracket, across lines.
ROUND_SPAN = r"(?s)\(.*\)"
LENTICULAR_SPAN = r"(?s)【.*】"
# A leading step number such as "1. ", "10." or "3 ".
STEP_NUMBER = r"^[0-9. ]+"


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space (spaces, tabs, new lines, U+3000) from both ends.

    ``btrim`` with an explicit character set avoids running a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def strip_newlines(c: Column) -> Column:
    """Remove carriage returns and new lines, then trim."""
    return trim_ws(F.regexp_replace(c, r"[\r\n]", ""))


def int_id(c: Column) -> Column:
    """The integer value of a decimal id after trimming, or null when it is not one."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def normalize_width(c: Column) -> Column:
    """Full-width ASCII forms to half width and U+3000 to a space; nothing else changes."""
    return F.translate(c, FULL_WIDTH, HALF_WIDTH)


def delete(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, pattern, "")


def word_chars_only(c: Column) -> Column:
    """Delete every character that is not a letter, number or underscore."""
    return delete(c, NON_WORD)


def clean_keyword_text(c: Column) -> Column:
    """Keep word characters, then delete ASCII letters and digits (no width change)."""
    return delete(delete(word_chars_only(c), ASCII_LETTERS), ASCII_DIGITS)


def clean_ingredient_name(c: Column) -> Column:
    """One ingredient name as a corpus token: width, brackets, symbols, Latin, digits."""
    x = normalize_width(c)
    x = delete(x, ROUND_SPAN)
    x = delete(x, LENTICULAR_SPAN)
    x = word_chars_only(x)
    x = delete(x, ASCII_LETTERS)
    return delete(x, ASCII_DIGITS)
