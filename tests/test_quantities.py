"""Amounts to quantity and unit."""

from __future__ import annotations

from mise.plans.quantities import split_amounts, split_lines


def test_amounts(spark):
    amounts = ["300ml", "4.5大匙", "4/2匙", "１匙", "一小撮", "兩片", "四分之一杯", "半顆", "少許",
               "十二顆", "一百零五g", None, "適量 "]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "k int, amount string")
    got = {r.k: (r.quantity, r.fraction, r.unit) for r in split_amounts(df).collect()}
    assert got == {
        0: (300.0, None, "ml"), 1: (4.5, None, "大匙"), 2: (2.0, "4/2", "匙"), 3: (1.0, None, "匙"),
        4: (1.0, None, "小撮"), 5: (2.0, None, "片"), 6: (0.25, "1/4", "杯"), 7: (0.5, "1/2", "顆"),
        8: (None, None, "少許"), 9: (12.0, None, "顆"), 10: (105.0, None, "g"),
        11: (None, None, None), 12: (None, None, "適量")}


def test_unusual_numbers(spark):
    want = {"1/0匙": (None, None, "1/0匙"), "零分之一杯": (None, None, "零分之一杯"),
            "1 1/2杯": (1.5, "1 1/2", "杯"), "1½杯": (1.5, "1 1/2", "杯"), "½杯": (0.5, "1/2", "杯"),
            "2-3顆": (2.5, None, "顆"), "2～3 顆": (2.5, None, "顆"), "一萬克": (10000.0, None, "克"),
            "兩萬三千零五克": (23005.0, None, "克"), "四兩": (4.0, None, "兩"),
            "兩三顆": (None, None, "兩三顆"), "5": (5.0, None, None), "": (None, None, None)}
    df = spark.createDataFrame([(a,) for a in want], "amount string")
    assert {r.amount: (r.quantity, r.fraction, r.unit) for r in split_amounts(df).collect()} == want


def test_whole_lines(spark):
    want = {"3顆 番茄": ("番茄", "3顆"), "番茄　３顆": ("番茄", "3顆"), "1 1/2杯 麵粉": ("麵粉", "1 1/2杯"),
            "五花肉 適量": ("五花肉", "適量"), "鹽": ("鹽", None), "黑 胡椒": ("黑 胡椒", None),
            "3顆": ("3顆", None), "蛋 2 顆": ("蛋", "2 顆"), "": ("", None)}
    lines = spark.createDataFrame([("u", i, t) for i, t in enumerate(want)],
                                  "url string, position int, line string")
    units = spark.createDataFrame([("顆", 50.0), ("杯", 200.0), ("適量", None)], "unit string, grams double")
    got = {r.line: (r["name"], r.amount) for r in split_lines(lines, units).collect()}
    assert got == want
