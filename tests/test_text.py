"""Text cleaning, numeral spelling, segmentation and entity decoding."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mise.functions.counts import parse_likes, parse_views
from mise.functions.numerals import spell_numbers
from mise.functions.text import (clean_ingredient_name, clean_keyword_text, int_id,
                                 normalize_width, trim_ws)
from mise.operators.segment import remove_words, segment_texts
from mise.plans.corpora import clean_text


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_width_maps_only_full_width_forms(spark):
    got = one(spark, normalize_width, ["ＡＢ１（大）。", "　ｘ", None, "abc", "①"])
    assert got == ["AB1(大)。", " x", None, "abc", "①"]


def test_normalize_width_is_idempotent(spark):
    once = one(spark, normalize_width, ["ＡＢ１（大）。　！～"])
    assert one(spark, normalize_width, once) == once


def test_trim_and_integer_ids(spark):
    assert one(spark, trim_ws, ["　 a b\t\n", ""]) == ["a b", ""]
    assert one(spark, int_id, [" 123 ", "12a", "", "99999999999999999999", "007"]) == [
        123, None, None, None, 7]


def test_keyword_cleaning_keeps_only_han_words(spark):
    assert one(spark, clean_keyword_text, ["好吃的 pasta 2人份!"]) == ["好吃的人份"]
    assert one(spark, clean_keyword_text, ["ＧＯＯＤ好"]) == ["ＧＯＯＤ好"]


def test_ingredient_name_cleaning(spark):
    got = one(spark, clean_ingredient_name,
              ["番茄（大）", "【醬】蒜頭", "蛋(大)或鴨蛋(小)", "糖100g", "番茄(", "奶油0"])
    assert got == ["番茄", "蒜頭", "蛋", "糖", "番茄", "奶油"]


@pytest.mark.parametrize("n,reading", [
    ("0", "零"), ("4", "四"), ("10", "十"), ("15", "十五"), ("20", "二十"), ("101", "一百零一"),
    ("110", "一百一十"), ("1005", "一千零五"), ("1200", "一千二百"), ("1010", "一千零一十"),
    ("9999", "九千九百九十九"), ("007", "零零七"), ("12345", "一二三四五"), ("00", "零零")])
def test_numbers_are_spelled(spark, n, reading):
    assert one(spark, spell_numbers, [n]) == [reading]


def test_numbers_inside_text(spark):
    assert one(spark, spell_numbers, ["加入4顆蛋", "烤箱預熱180度10分鐘", "", None]) == [
        "加入四顆蛋", "烤箱預熱一百八十度十分鐘", "", None]


def test_step_chain_before_segmentation(spark):
    df = spark.createDataFrame([("1. 加入4顆蛋(常溫)",), ("10. 起鍋",)], "v string")
    got = [r[0] for r in df.select(clean_text(F.col("v"), True)).collect()]
    assert got == ["加入四顆蛋", "起鍋"]


def forward_longest(textv: str, words: set[str]) -> list[str]:
    out, i, longest = [], 0, max((len(w) for w in words), default=0)
    while i < len(textv):
        for size in range(min(longest, len(textv) - i), 0, -1):
            if textv[i:i + size] in words:
                out.append(textv[i:i + size])
                i += size
                break
        else:
            out.append(textv[i])
            i += 1
    return out


def segmented(spark, texts, words):
    """Tokens of each text under a dictionary of ``words``."""
    rows = spark.createDataFrame([(i, [t]) for i, t in enumerate(texts)], "k int, v array<string>")
    lexicon = spark.createDataFrame([("dict", w) for w in words], "list_name string, entry string")
    got = segment_texts(rows, "k", "v", lexicon).orderBy("k").collect()
    return [r.tokens[0] for r in got]


def test_segmentation_example(spark):
    assert segmented(spark, ["番茄炒蛋", "", None], ["番茄", "炒蛋"]) == [["番茄", "炒蛋"], [], None]
    assert segmented(spark, ["番茄"], []) == [["番", "茄"]]


def test_segmentation_equals_brute_force(spark):
    rng = random.Random(7)
    alphabet = "番茄炒蛋起司雞肉a1_😀.*"
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(40)}
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    assert segmented(spark, texts, sorted(words)) == [forward_longest(t, words) for t in texts]


def test_segmentation_with_a_large_dictionary(spark):
    """400,000 generated entries of three characters."""
    han = lambda c: F.decode(F.unhex(F.lpad(F.hex(c + 0x4E00), 4, "0")), "UTF-16BE")
    n = F.col("id")
    lexicon = spark.range(400_000).select(F.lit("dict").alias("list_name"), F.concat(
        han(n % 600), han((n / 600).cast("int") % 600), han((n * 7) % 600)).alias("entry")).distinct()
    words = {r.entry for r in lexicon.collect()}
    rng = random.Random(3)
    known = sorted(words)
    texts = ["".join(rng.choice(known)[:rng.randint(1, 3)] for _ in range(20)) for _ in range(20)]
    rows = spark.createDataFrame([(i, [t]) for i, t in enumerate(texts)], "k int, v array<string>")
    got = segment_texts(rows, "k", "v", lexicon).orderBy("k").collect()
    assert [r.tokens[0] for r in got] == [forward_longest(t, words) for t in texts]


def test_stop_word_removal_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["的", "番茄", "番茄", "The", "the"], ["的", "the"])],
                               "v array<string>, w array<string>")
    assert df.select(remove_words(F.col("v"), F.col("w"))).first()[0] == ["番茄", "番茄", "The"]


def test_likes_and_views(spark):
    assert one(spark, parse_likes, ["1,234", "1.2", "1.13", "n/a", "2.1萬", "0", "", "--", None,
                                    " 523 "]) == [1234, 12000, 11300, None, 21000, 0, None, None,
                                                  None, 523]
    assert one(spark, parse_views, ["3.5 萬次瀏覽", "9,876 次瀏覽", "0", "瀏覽", "74.7 萬次瀏覽",
                                    "1 234 次瀏覽", None]) == [35000, 9876, 0, None, 747000, 1, None]
