"""Search texts that name no ingredient, read as the ingredient they probably mean.

Texts and names are compared in a plain form: half width, lower case, letters, numbers and
underscores only.  Equal forms are a match.  So are forms that one edit apart separates: a
character added, left out, replaced or swapped with its neighbour.

Such pairs are found without comparing every text with every name.  Two forms one edit apart
become equal when at most one character is deleted from each, so both sides are indexed by
their forms with one character deleted, and only pairs that share an entry are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.text import normalize_width, word_chars_only
from mise.plans.chat import unknown_texts
from mise.plans.corpora import clean_lexicon
from mise.plans.matching import coded_names
from mise.sources.tables import read_table


def plain_form(text: Column) -> Column:
    return word_chars_only(F.lower(normalize_width(text)))


def _without_one(form: Column) -> Column:
    """The form itself and every way to delete one of its characters."""
    places = F.sequence(F.lit(1), F.length(form))
    return F.array_union(F.array(form), F.transform(places, lambda k: F.concat(
        F.substring(form, F.lit(1), k - 1), F.substr(form, k + 1))))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one insertion, deletion, replacement or swap of neighbours turns a into b."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)),
        F.substr(a, k + 2)) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def meant_ingredients(texts: DataFrame, codes: DataFrame, words: DataFrame) -> DataFrame:
    """(text, ingredient, distance): the closest ingredient names of each distinct ``text``.

    ``words`` are correctly written words (``entry``), which are never read as a misspelling.
    """
    names = (coded_names(codes).withColumn("name", plain_form(F.col("ingredient"))).where("name <> ''")
             .groupBy("name").agg(F.min("ingredient").alias("ingredient")))
    longest = names.agg(F.coalesce(F.max(F.length("name")), F.lit(0))).scalar()
    formed = texts.select("text", plain_form(F.col("text")).alias("form")).where("form <> ''")
    forms = formed.select("form").distinct().where(F.length("form") <= longest + 1)
    same = forms.join(names, F.col("form") == F.col("name")).select("form", "ingredient", F.lit(0).alias("distance"))
    index = names.where(F.length("name") >= 2).select("name", "ingredient", F.explode(_without_one(F.col("name"))).alias("part"))
    asked = (forms.where(F.length("form") >= 2).join(words, F.col("form") == F.col("entry"), "left_anti")
             .select("form", F.explode(_without_one(F.col("form"))).alias("part")))
    near = (asked.join(index, "part").select("form", "name", "ingredient").distinct()
            .where(_one_edit(F.col("form"), F.col("name"))).select("form", "ingredient", F.lit(1).alias("distance")))
    closest = F.min("distance").over(Window.partitionBy("form"))
    found = same.unionByName(near).withColumn("closest", closest).where("distance = closest")
    return formed.join(found, "form").select("text", "ingredient", "distance")


def correct_searches_job(spark: SparkSession, root: str) -> DataFrame:
    """The ingredients that unanswered chat texts probably mean."""
    codes = read_table(spark, root, "ingredient_codes")
    words = clean_lexicon(read_table(spark, root, "lexicon")).where("list_name = 'dict'").select("entry")
    return meant_ingredients(unknown_texts(read_table(spark, root, "chat_events"), codes), codes, words)
