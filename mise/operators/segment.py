"""Dictionary segmentation of unspaced Chinese text by forward longest match.

From the start of the text, take the longest dictionary entry that begins the
rest, or one character (code point) when none does, and repeat.

The dictionary stays a table of any size.  Each row's substrings, of the lengths that
entries have, are joined to it, which finds the entries that occur in the row's own
texts.  These few entries, longest first and followed by ``.``, make the row's regular
expression.  Java tries alternatives in order, so its matches are exactly the
forward-longest-match tokens: entries that do not occur in a text cannot change them.
Stop words are found by the same join, as a token is a substring of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY, STOP = "dict", "stop"


def longest_match_pattern(words: Column) -> Column:
    """A regex whose leftmost match at each position is the forward-longest-match token."""
    ordered = F.array_sort(F.transform(words, lambda w: F.struct(
        F.negative(F.length(w)).alias("size"), w.alias("word"))))
    escaped = F.transform(ordered, lambda w: F.concat(
        F.regexp_replace(w["word"], r"([^\p{L}\p{N}])", r"\\$1"), F.lit("|")))
    return F.concat(F.lit("(?s)(?:"), F.array_join(escaped, ""), F.lit(".)"))


def entries_found(rows: DataFrame, key: str, texts: str, lexicon: DataFrame) -> DataFrame:
    """(key, words, stops): dictionary entries and stop words that occur in a row's texts."""
    sizes = lexicon.agg(F.collect_set(F.length("entry"))).scalar()
    # The look-ahead matches at every position, so it lists overlapping substrings.
    window = F.concat(F.lit("(?s)(?=(.{"), F.col("_size").cast("string"), F.lit("}))"))
    parts = (rows.select(key, F.explode(texts).alias("_text")).withColumn("_sizes", sizes)
             .select(key, "_text", F.explode("_sizes").alias("_size"))
             .select(key, F.explode(F.array_distinct(
                 F.regexp_extract_all("_text", window, F.lit(1)))).alias("entry")))

    def listed(name: str) -> Column:
        return F.collect_set(F.when(F.col("list_name") == name, F.col("entry")))

    return (parts.join(lexicon, "entry").groupBy(key)
            .agg(listed(DICTIONARY).alias("words"), listed(STOP).alias("stops")))


def segment_texts(rows: DataFrame, key: str, texts: str, lexicon: DataFrame) -> DataFrame:
    """``rows`` with ``tokens``, one list per text of the array column ``texts``, and
    ``stops``, the stop words that occur in them.

    ``key`` names each row once.  ``lexicon`` holds distinct (list_name, entry) rows.  A null
    array gives null, a null text a null list and an empty text an empty list.
    """
    none = F.array().cast("array<string>")
    known = (rows.join(entries_found(rows, key, texts, lexicon), key, "left")
             .withColumn("_pattern", longest_match_pattern(F.coalesce("words", none)))
             .withColumn("stops", F.coalesce("stops", none)))
    return known.withColumn("tokens", F.transform(texts, lambda t: F.regexp_extract_all(
        t, F.col("_pattern"), F.lit(0)))).drop("words", "_pattern")


def remove_words(tokens: Column, words: Column) -> Column:
    """Drop tokens equal to any of ``words`` (case-sensitive), keeping order and repeats."""
    return F.filter(tokens, lambda t: ~F.array_contains(words, t))
