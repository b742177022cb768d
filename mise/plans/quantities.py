"""Ingredient amounts split into a numeric quantity and a unit.

Amounts are written as Arabic numbers (``300ml``, ``4.5大匙``, ``4/2匙``, ``1 1/2杯``,
``½杯``, full-width ``１匙``), ranges (``2-3顆``, which count as their mean), Chinese
numerals (``一小撮``, ``兩片``, ``一萬克``), Chinese fractions (``四分之一杯`` is 1/4 cup),
``半`` (a half) or words without a quantity (``少許``, ``適量``).  A text that is no
proper number, such as one with a zero denominator, has no quantity and is kept whole
as the unit.

Site-b ingredient lines hold name and amount in one text; ``split_lines`` parts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import ANY_SPACE, normalize_width, trim_ws
from mise.plans.corpora import canonical_recipes
from mise.plans.extract import flat_recipes
from mise.sources.tables import read_table

# One-character fractions and what they stand for.
FRACTION_SIGNS = {"½": "1/2", "⅓": "1/3", "⅔": "2/3", "¼": "1/4", "¾": "3/4", "⅛": "1/8",
                  "⅜": "3/8", "⅝": "5/8", "⅞": "7/8"}
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# Groups: whole part of a mixed number, number, denominator, upper end, its denominator, unit.
ARABIC = (rf"(?s)^(?:({NUMBER})\s+(?={NUMBER}/))?({NUMBER})(?:/({NUMBER}))?"
          rf"(?:\s*[-~–—至到]\s*({NUMBER})(?:/({NUMBER}))?)?\s*(.*)$")
DIGITS = "零一二三四五六七八九"
# A Chinese number below ten thousand: 兩 is a two before 百, 千, 萬 or a unit.
UNIT_DIGIT, LEAD_DIGIT = "[一二三四五六七八九]", "[一二兩三四五六七八九]"
TENS = rf"(?:零?{UNIT_DIGIT}?十{UNIT_DIGIT}?|零{UNIT_DIGIT})?"
SECTION = (rf"(?:{LEAD_DIGIT}千(?:零?{LEAD_DIGIT}百)?{TENS}|{LEAD_DIGIT}百{TENS}"
           rf"|{UNIT_DIGIT}?十{UNIT_DIGIT}?|{LEAD_DIGIT})")
NUMERAL = rf"(?:{SECTION}萬(?:零?{SECTION})?|{SECTION}|零)"
CN_FRACTION = rf"(?s)^({NUMERAL})分之({NUMERAL})\s*(.*)$"
CN_NUMBER = rf"(?s)^({NUMERAL})(?![{DIGITS}十百千萬])\s*(.*)$"
HALF = r"(?s)^半\s*(.*)$"
# The most pieces a number can have when split at white space: "1 1/2 - 2".
NUMBER_PIECES = 4


def numeral_value(c: Column) -> Column:
    """Value of a Chinese number; null for an empty text."""
    def state(whole: Column, section: Column, digit: Column) -> Column:
        return F.struct(whole.cast("bigint").alias("whole"), section.cast("bigint").alias("section"),
                        digit.cast("bigint").alias("digit"))

    def read(s: Column, ch: Column) -> Column:
        digit = F.position(ch, F.lit(DIGITS)) - 1
        place = F.when(ch == "十", 10).when(ch == "百", 100).otherwise(1000)
        return (F.when(digit >= 0, state(s["whole"], s["section"], digit))
                .when(ch == "萬", state((s["section"] + s["digit"]) * 10_000, F.lit(0), F.lit(0)))
                .otherwise(state(s["whole"], s["section"] + F.greatest(s["digit"], F.lit(1)) * place,
                                 F.lit(0))))

    letters = F.split(F.replace(c, F.lit("兩"), F.lit("二")), "")
    return F.when(c != "", F.aggregate(letters, state(F.lit(0), F.lit(0), F.lit(0)), read,
                                       lambda s: s["whole"] + s["section"] + s["digit"]))


def split_amounts(items: DataFrame) -> DataFrame:
    """Add quantity, fraction text and unit to rows with an ``amount`` column."""
    a = normalize_width(F.col("amount"))
    for sign, plain in FRACTION_SIGNS.items():
        a = F.replace(a, F.lit(sign), F.lit(f" {plain}"))
    text = F.col("_text")
    part = lambda k: F.regexp_extract(text, ARABIC, k)
    number = lambda k: part(k).try_cast("double")
    divisor = lambda k: F.coalesce(number(k), F.lit(1.0))
    staged = items.withColumn("_text", trim_ws(a)).select(
        "*", number(1).alias("_whole"), number(2).alias("_num"), divisor(3).alias("_den"),
        number(4).alias("_high"), divisor(5).alias("_high_den"), part(6).alias("_arabic_unit"),
        F.when(part(3) != "", F.concat_ws("/", part(2), part(3))).alias("_fraction"),
        numeral_value(F.regexp_extract(text, CN_FRACTION, 1)).alias("_cden"),
        numeral_value(F.regexp_extract(text, CN_FRACTION, 2)).alias("_cnum"),
        F.regexp_extract(text, CN_FRACTION, 3).alias("_cfrac_unit"),
        numeral_value(F.regexp_extract(text, CN_NUMBER, 1)).alias("_cn"),
        F.regexp_extract(text, CN_NUMBER, 2).alias("_cn_unit"),
        text.rlike(HALF).alias("_half"), F.regexp_extract(text, HALF, 1).alias("_half_unit"))
    low = F.coalesce("_whole", F.lit(0.0)) + F.try_divide("_num", "_den")
    high = F.try_divide("_high", "_high_den")
    arabic = F.col("_num").isNotNull() & (F.col("_den") != 0) & (F.col("_high_den") != 0)
    chinese_fraction = F.col("_cden") > 0
    chinese = F.col("_cn").isNotNull() & ~text.rlike(CN_FRACTION)
    quantity = (F.when(arabic, F.when(high.isNull(), low).otherwise((low + high) / 2))
                .when(chinese_fraction, F.try_divide("_cnum", "_cden"))
                .when(F.col("_half"), F.lit(0.5))
                .when(chinese, F.col("_cn").cast("double")))
    fraction = (F.when(arabic, F.when(F.col("_fraction").isNotNull(), F.concat_ws(
                    " ", F.col("_whole").cast("bigint").cast("string"), "_fraction")))
                .when(chinese_fraction, F.concat_ws("/", F.col("_cnum").cast("string"),
                                                    F.col("_cden").cast("string")))
                .when(F.col("_half"), F.lit("1/2")))
    unit = (F.when(arabic, F.col("_arabic_unit"))
            .when(chinese_fraction, F.col("_cfrac_unit"))
            .when(F.col("_half"), F.col("_half_unit"))
            .when(chinese, F.col("_cn_unit"))
            .otherwise(text))
    return staged.select(*items.columns, quantity.alias("quantity"), fraction.alias("fraction"),
                         F.nullif(unit, F.lit("")).alias("unit"))


def ingredient_amounts(recipes: DataFrame) -> DataFrame:
    """(recipe_id, position, name, amount) of each recipe's ingredient list."""
    return recipes.select("recipe_id", F.posexplode("ingredient").alias("pos", "i")).select(
        "recipe_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("i.name").alias("name"), F.col("i.amount").alias("amount"))


def split_lines(lines: DataFrame, units: DataFrame) -> DataFrame:
    """(url, position, line, name, amount) of whole ingredient lines.

    A line is cut at white space.  Its longest leading run of pieces that reads as an
    amount is the amount, else its longest closing run; one piece at least stays for the
    name.  A run is an amount if it is a bare number or has a unit that ``units`` lists.
    """
    pieces = F.filter(F.split(normalize_width(F.col("line")), ANY_SPACE), lambda p: p != "")
    known = units.select("unit").distinct().withColumn("_listed", F.lit(True))
    unit_pieces = units.agg(F.max(F.size(F.split(F.col("unit"), ANY_SPACE)))).scalar()
    cut = lines.select("url", "position", "line", pieces.alias("_pieces")).withColumn(
        "_longest", F.least(F.size("_pieces") - 1, NUMBER_PIECES + F.coalesce(unit_pieces, F.lit(0))))
    runs = cut.withColumn("_size", F.explode_outer(
        F.when(F.col("_longest") > 0, F.sequence(F.lit(1), F.col("_longest")))))
    sides = F.array(*[F.struct(F.lit(leads).alias("leads"), F.array_join(
        F.slice("_pieces", start, F.col("_size")), " ").alias("text"))
        for leads, start in ((True, F.lit(1)), (False, F.size("_pieces") - F.col("_size") + 1))])
    tried = runs.withColumn("_run", F.explode_outer(F.when(F.col("_size").isNotNull(), sides)))
    read = split_amounts(tried.withColumn("amount", F.col("_run.text"))).join(known, "unit", "left")
    is_amount = F.col("_listed") | (F.col("quantity").isNotNull() & F.col("unit").isNull())
    best = (read.groupBy("url", "position", "line")
            .agg(F.max(F.when(is_amount, F.struct(F.col("_run.leads").alias("leads"), "_size")))
                 .alias("_best"))
            .withColumn("_pieces", pieces))
    size, leads, count = F.col("_best._size"), F.col("_best.leads"), F.size("_pieces")
    joined = lambda start, n: F.array_join(F.slice("_pieces", start, n), " ")
    return best.select(
        "url", "position", "line",
        F.when(size.isNull(), F.array_join("_pieces", " "))
        .when(leads, joined(size + 1, count - size)).otherwise(joined(F.lit(1), count - size)).alias("name"),
        F.when(leads, joined(F.lit(1), size)).when(~leads, joined(count - size + 1, size)).alias("amount"))


# Jobs ---------------------------------------------------------------------------

def normalize_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    recipes = canonical_recipes(read_table(spark, root, "recipe_docs"))
    return split_amounts(ingredient_amounts(recipes))


def split_flat_ingredients_job(spark: SparkSession, root: str) -> DataFrame:
    """Name and amount of every ingredient line of the site-b recipes."""
    records, _ = flat_recipes(read_table(spark, root, "crawl_pages"))
    lines = (records.select("url", "ingredient").distinct()
             .select("url", F.posexplode("ingredient").alias("pos", "line"))
             .select("url", (F.col("pos") + 1).cast("int").alias("position"), "line"))
    return split_lines(lines, read_table(spark, root, "unit_weights"))
