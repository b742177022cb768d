"""Word lists, text normalisation and the three token corpora.

A recipe's text comes from its canonical document: the stored copies of one
trimmed integer recipe id are reduced with ``min`` per field (code-point order,
lists element by element), a partial aggregate on the recipe id.  Cleaning runs
as chains of built-in regular expressions inside ``transform``; segmentation
and stop-word removal join the lexicon table.

Corpora:
    ingredient   one token per cleaned ingredient name, in page order
    step         cleaned, number-spelled, segmented steps without stop words
    description  the same chain on the description (no step-number deletion)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.numerals import spell_numbers
from mise.functions.text import (ASCII_LETTERS, ROUND_SPAN, STEP_NUMBER, clean_ingredient_name,
                                 clean_keyword_text, delete, normalize_width, trim_ws,
                                 word_chars_only)
from mise.operators.segment import remove_words, segment_texts
from mise.plans.catalog import with_recipe_key
from mise.session import output_dir
from mise.sources.store import checkpointed
from mise.sources.tables import read_table

CORPORA = ("ingredient", "step", "description")


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (list_name, entry) with entries trimmed of white space; blanks dropped."""
    return (lexicon.select("list_name", trim_ws(F.col("entry")).alias("entry"))
            .where(F.col("entry") != "").distinct())


def canonical_recipes(docs: DataFrame) -> DataFrame:
    """One row per integer recipe id with the lowest value of each text field."""
    return (with_recipe_key(docs).groupBy(F.col("rid").alias("recipe_id"))
            .agg(F.min("recipe_name").alias("recipe_name"),
                 F.min("description").alias("description"),
                 F.min("ingredient").alias("ingredient"),
                 F.min("cooking_steps").alias("cooking_steps")))


def clean_text(text: Column, step: bool) -> Column:
    """Clean a step or description and spell its numbers, ready for segmentation."""
    x = normalize_width(text)
    if step:
        x = delete(x, STEP_NUMBER)
    x = delete(x, ROUND_SPAN)
    x = spell_numbers(x)
    return delete(word_chars_only(x), ASCII_LETTERS)


def _non_empty(df: DataFrame) -> DataFrame:
    return df.where(F.size("tokens") > 0)


def ingredient_corpus(recipes: DataFrame) -> DataFrame:
    names = F.transform("ingredient", lambda i: clean_ingredient_name(i["name"]))
    tokens = F.filter(names, lambda t: t.isNotNull() & (t != ""))
    return _non_empty(recipes.select("recipe_id", F.coalesce(tokens, F.array()).alias("tokens")))


def _text_corpus(recipes: DataFrame, texts: Column, lexicon: DataFrame) -> DataFrame:
    """All tokens of a recipe's texts, in order, without stop words."""
    cut = segment_texts(recipes.select("recipe_id", texts.alias("texts")), "recipe_id", "texts",
                        lexicon)
    tokens = F.flatten(F.filter("tokens", lambda t: t.isNotNull()))
    return _non_empty(cut.select("recipe_id", remove_words(
        F.coalesce(tokens, F.array()), F.col("stops")).alias("tokens")))


def step_corpus(recipes: DataFrame, lexicon: DataFrame) -> DataFrame:
    steps = F.transform("cooking_steps", lambda s: clean_text(s, step=True))
    return _text_corpus(recipes, steps, lexicon)


def description_corpus(recipes: DataFrame, lexicon: DataFrame) -> DataFrame:
    return _text_corpus(recipes, F.array(clean_text(F.col("description"), step=False)), lexicon)


def corpus(name: str, recipes: DataFrame, lex: DataFrame) -> DataFrame:
    if name == "ingredient":
        return ingredient_corpus(recipes)
    if name == "step":
        return step_corpus(recipes, lex)
    return description_corpus(recipes, lex)


def segmented_descriptions(recipes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(recipe_id, cleaned, tokens, stops): descriptions keyword-cleaned and segmented, with
    the stop words that occur in them."""
    cleaned = F.coalesce(clean_keyword_text(F.col("description")), F.lit(""))
    cut = segment_texts(recipes.select("recipe_id", F.array(cleaned).alias("texts")), "recipe_id",
                        "texts", lexicon)
    return cut.select("recipe_id", F.col("texts")[0].alias("cleaned"),
                      F.col("tokens")[0].alias("tokens"), "stops")


def write_corpora(corpora: dict[str, DataFrame], target: str) -> dict[str, str]:
    """One text folder per corpus, one space-joined line per recipe (overwriting).

    The recipe id is the first piece of each line, so sentences read back stay keyed by
    recipe rather than by position.
    """
    paths = {}
    for name, df in corpora.items():
        path = f"{target}/{name}"
        (df.select(F.concat_ws(" ", F.col("recipe_id").cast("string"), "tokens").alias("value"))
         .write.mode("overwrite").text(path))
        paths[name] = path
    return paths


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Sentences back from a corpus folder: pieces split on spaces, empties dropped; the first
    is the recipe id."""
    pieces = F.filter(F.split("value", " "), lambda t: t != "")
    return spark.read.text(path).select(F.get(pieces, F.lit(0)).cast("bigint").alias("recipe_id"),
                                        F.slice(pieces, 2, 1 << 30).alias("tokens"))


# Jobs ---------------------------------------------------------------------------

def _recipes_and_lexicon(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    recipes = canonical_recipes(read_table(spark, root, "recipe_docs"))
    return recipes, clean_lexicon(read_table(spark, root, "lexicon"))


def load_lexicon_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_lexicon(read_table(spark, root, "lexicon"))


def normalize_width_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "recipe_docs")
    return docs.select(
        "recipe_id", "subcategory_id",
        normalize_width(F.col("recipe_name")).alias("recipe_name"),
        normalize_width(F.col("description")).alias("description"),
        F.transform("cooking_steps", normalize_width).alias("cooking_steps"),
        F.transform("ingredient", lambda i: normalize_width(i["name"])).alias("ingredient_names"))


def spell_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "recipe_docs")
    steps = docs.select("recipe_id", F.posexplode("cooking_steps").alias("pos", "raw"))
    step = delete(F.col("raw"), STEP_NUMBER)
    return (steps.select("recipe_id", (F.col("pos") + 1).cast("int").alias("step_no"),
                         step.alias("step"))
            .distinct()
            .withColumn("spelled", spell_numbers(F.col("step"))))


def segment_text_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _recipes_and_lexicon(spark, root)
    return segmented_descriptions(recipes, lex).drop("stops")


def ingredient_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    return ingredient_corpus(canonical_recipes(read_table(spark, root, "recipe_docs")))


def step_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _recipes_and_lexicon(spark, root)
    return step_corpus(recipes, lex)


def description_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _recipes_and_lexicon(spark, root)
    return description_corpus(recipes, lex)


def written_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Write the three corpora and read them back as (corpus, recipe_id, tokens)."""
    recipes, lex = _recipes_and_lexicon(spark, root)
    paths = write_corpora({n: corpus(n, recipes, lex) for n in CORPORA},
                          output_dir(spark, root, "corpora"))
    parts = [read_corpus(spark, paths[n]).select(F.lit(n).alias("corpus"), "recipe_id", "tokens")
             for n in CORPORA]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Materialised, so a later rewrite of the corpus folders cannot affect it.
    return checkpointed(out)


def write_token_corpora_job(spark: SparkSession, root: str) -> DataFrame:
    return written_corpora(spark, root)
