"""Description keywords: term counts, TF-IDF weights and the top three terms.

Weights follow the smoothed, L2-normalised TF-IDF of common text toolkits:
``raw = tf * (ln((1 + N) / (1 + df)) + 1)``, divided per document by the square
root of the sum of squared raw weights.  MLlib's ``IDF`` omits the ``+ 1`` (a term
in every document would weigh 0), so the weights are computed with aggregates
and a per-document window over the long (recipe, term) table; the vocabulary is
never densified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators.ranking import top_k
from mise.operators.segment import remove_words
from mise.plans.corpora import (CORPORA, canonical_recipes, clean_lexicon, corpus,
                                segmented_descriptions)
from mise.session import output_dir
from mise.sources.store import checkpointed
from mise.sources.tables import read_table

TOP_TERMS = 3
SAMPLE_SIZE, SAMPLE_SEED = 2000, 1
# Mined stop words are vocabulary terms starting with this character (U+4E00).
MINED_PREFIX = "一"


def keyword_tokens(recipes: DataFrame, lex: DataFrame) -> DataFrame:
    """(recipe_id, terms): segmented description minus stop words, lower-cased,
    tokens of one character dropped."""
    seg = segmented_descriptions(recipes, lex)
    kept = F.transform(remove_words(F.col("tokens"), F.col("stops")), F.lower)
    return seg.select("recipe_id", F.filter(kept, lambda t: F.length(t) >= 2).alias("terms"))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """(recipe_id, term, tf) for every term present in a document."""
    return (docs.select("recipe_id", F.explode("terms").alias("term"))
            .groupBy("recipe_id", "term").agg(F.count("*").alias("tf")))


def term_counts(tf: DataFrame) -> DataFrame:
    return tf.groupBy("term").agg(F.sum("tf").alias("term_count"),
                                  F.count("*").alias("doc_count"))


def tfidf(docs: DataFrame) -> DataFrame:
    """(recipe_id, term, weight) with N = all documents, including empty ones.

    N enters as a scalar subquery, evaluated once and inlined as a constant.
    """
    docs = checkpointed(docs)  # read three times below; texts are segmented once
    n_docs = docs.agg(F.count("*")).scalar()
    tf = term_frequencies(docs)
    df_ = term_counts(tf).select("term", "doc_count")
    raw = tf.join(df_, "term").withColumn(
        "raw", F.col("tf") * (F.log((1 + n_docs) / (1 + F.col("doc_count"))) + 1))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("recipe_id")))
    return raw.select("recipe_id", "term", (F.col("raw") / norm).alias("weight"))


def top_terms(weights: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """(recipe_id, keywords): up to k terms by weight (rounded to 9 places) desc, term asc."""
    ranked = top_k(weights, ["recipe_id"],
                   [F.round("weight", 9).desc(), F.col("term").asc()], k)
    return (ranked.groupBy("recipe_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
            .select("recipe_id", F.transform("_t", lambda x: x["term"]).alias("keywords")))


def keyword_table(recipes: DataFrame, lex: DataFrame) -> DataFrame:
    docs = keyword_tokens(recipes, lex)
    best = top_terms(tfidf(docs))
    return (recipes.select("recipe_id", "recipe_name", "description")
            .join(best, "recipe_id", "left")
            .withColumn("keywords", F.coalesce("keywords", F.array().cast("array<string>"))))


def write_keyword_csv(keywords: DataFrame, path: str) -> None:
    """CSV with a header, keywords as JSON text (overwriting)."""
    (keywords.select("recipe_id", "recipe_name", "description",
                     F.to_json("keywords").alias("keywords"))
     .write.mode("overwrite").option("header", True).option("escape", '"')
     .csv(path))


def sample_exact(rows: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of the key.

    The hash depends only on the seed and the recipe id, so the same input gives
    the same sample on any cluster layout; ``orderBy().limit()`` is a bounded top-n
    (each task keeps n rows, one task merges them).
    """
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col("recipe_id")), F.col("recipe_id")).limit(n)


# Jobs ---------------------------------------------------------------------------

def _docs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    recipes = canonical_recipes(read_table(spark, root, "recipe_docs"))
    return recipes, clean_lexicon(read_table(spark, root, "lexicon"))


def term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _docs(spark, root)
    return term_counts(term_frequencies(keyword_tokens(recipes, lex)))


def tfidf_weights_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _docs(spark, root)
    return tfidf(keyword_tokens(recipes, lex))


def description_keywords(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _docs(spark, root)
    return keyword_table(recipes, lex)


def description_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    table = checkpointed(description_keywords(spark, root))
    path = output_dir(spark, root, "keywords")
    write_keyword_csv(table, path)
    return table


def mine_stop_words_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _docs(spark, root)
    stops = (clean_lexicon(read_table(spark, root, "lexicon"))
             .where(F.col("list_name") == "stop").select(F.col("entry").alias("word")))
    mined = (term_counts(term_frequencies(keyword_tokens(recipes, lex)))
             .where(F.col("term").startswith(MINED_PREFIX)).select(F.col("term").alias("word")))
    flagged = stops.withColumn("stop", F.lit(True)).unionByName(
        mined.withColumn("stop", F.lit(False)))
    return flagged.groupBy("word").agg((~F.max("stop")).alias("mined"))


def corpus_statistics(corpora: DataFrame) -> DataFrame:
    """(corpus, documents, vocabulary, tokens) over (corpus, recipe_id, tokens) rows.

    Texts are segmented once: each document counts as one null beside its tokens, and all
    three figures come from the counts per corpus and token, which are spread over the
    vocabulary rather than over the four corpus names.
    """
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("tokens", F.array().cast("array<string>")))
    counts = (corpora.select("corpus", F.explode(marked).alias("token"))
              .groupBy("corpus", "token").agg(F.count("*").alias("n")))
    return counts.groupBy("corpus").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("documents"),
        F.count("token").alias("vocabulary"),
        F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"))


def corpus_stats_job(spark: SparkSession, root: str) -> DataFrame:
    recipes, lex = _docs(spark, root)
    parts = [corpus(name, recipes, lex).select(F.lit(name).alias("corpus"), "recipe_id", "tokens")
             for name in CORPORA]
    parts.append(keyword_tokens(recipes, lex).select(
        F.lit("keywords").alias("corpus"), "recipe_id", F.col("terms").alias("tokens")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return corpus_statistics(rows)


def sample_recipes_exact_job(spark: SparkSession, root: str) -> DataFrame:
    table = description_keywords(spark, root)
    return sample_exact(table.where(F.size("keywords") > 0).select("recipe_id", "keywords"))
