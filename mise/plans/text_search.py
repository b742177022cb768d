"""Recipes for free text that names no ingredient.

A recipe's document is its name and description, a search's is its text; both are cleaned,
segmented and cleared of stop words alike.  The score is the sum of the TF-IDF weights that the
search's terms have in the document.

Searches that come down to the same terms are answered once.  Long searches share some term with
most recipes, so the scores are not joined but worked out between blocks of searches and blocks of
recipes, and each pair of blocks passes on its best five per search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import clean_keyword_text
from mise.operators.block_pairs import block_pairs
from mise.operators.ranking import top_k
from mise.operators.segment import remove_words, segment_texts
from mise.plans.chat import unknown_texts
from mise.plans.corpora import canonical_recipes, clean_lexicon
from mise.plans.keywords import tfidf
from mise.sources.store import checkpointed
from mise.sources.tables import read_table

K = 5
SEARCHES, RECIPES = 2048, 4096  # rows of a block
TERMS = 1024  # columns of a matrix of term weights


def terms(rows: DataFrame, key: str, texts: list[str], lexicon: DataFrame) -> DataFrame:
    """(key, terms): terms of two or more characters, from all text columns in order, each
    segmented on its own."""
    cleaned = F.array(*[F.coalesce(clean_keyword_text(F.col(c)), F.lit("")) for c in texts])
    cut = segment_texts(rows.select(key, cleaned.alias("texts")), key, "texts", lexicon)
    kept: Column = F.transform(remove_words(F.flatten("tokens"), F.col("stops")), F.lower)
    return cut.select(key, F.filter(kept, lambda t: F.length(t) >= 2).alias("terms"))


def summed_weights(asked: pd.Series, known: pd.DataFrame) -> np.ndarray:
    """One row per search and one column per recipe: the sum of the recipe's ``weights`` of the
    search's terms.  Both sides hold lists of numbered ``terms``.

    Terms that many searches and recipes have are summed by matrix products, the others one by one.
    """
    def by_term(lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.concatenate(lists.to_list())
        order = np.argsort(flat, kind="stable")
        return flat[order], np.repeat(np.arange(len(lists)), lists.str.len())[order], order

    (asked_terms, row, _), (known_terms, col, order) = by_term(asked), by_term(known["terms"])
    weight = np.concatenate(known["weights"].to_list())[order]
    shared = np.intersect1d(asked_terms, known_terms)
    rows = [slice(*ends) for ends in zip(*(np.searchsorted(asked_terms, shared, side) for side in ("left", "right")))]
    cols = [slice(*ends) for ends in zip(*(np.searchsorted(known_terms, shared, side) for side in ("left", "right")))]
    scores = np.zeros((len(asked), len(known)))
    pairs = np.array([(r.stop - r.start) * (c.stop - c.start) for r, c in zip(rows, cols)])
    often = np.flatnonzero(pairs * 32 > scores.size)
    for start in range(0, len(often), TERMS):
        some = often[start:start + TERMS]
        has, weighs = np.zeros((len(asked), len(some))), np.zeros((len(some), len(known)))
        for place, term in enumerate(some):
            has[row[rows[term]], place] = 1
            weighs[place, col[cols[term]]] = weight[cols[term]]
        scores += has @ weighs
    for term in np.flatnonzero(pairs * 32 <= scores.size):
        scores[np.ix_(row[rows[term]], col[cols[term]])] += weight[cols[term]]
    return scores


def best_of_block(k: int):
    """A function of a block of searches and a block of recipes: the k best recipes per search."""
    def best(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("recipe_id")
        scores = summed_weights(asked["terms"], known)
        # Whole numbers that order by the rounded score, then by the lower recipe id.
        order = np.where(scores > 0, np.rint(scores * 1e9) * len(known) + np.arange(len(known))[::-1], -1)
        first = max(0, len(known) - k)
        col = np.argpartition(order, first, axis=1)[:, first:]
        found = pd.DataFrame({"search": np.repeat(asked["search"].to_numpy(), col.shape[1]),
                              "recipe_id": known["recipe_id"].to_numpy()[col].ravel(),
                              "score": np.take_along_axis(scores, col, 1).ravel()})
        return found[found["score"] > 0]

    return best


def search(texts: DataFrame, recipes: DataFrame, lexicon: DataFrame, k: int = K) -> DataFrame:
    """(text, rank, recipe_id, recipe_name, score) for each distinct ``text``."""
    asked = checkpointed(terms(texts.withColumn("written", F.col("text")), "text", ["written"], lexicon)
                         .select("text", F.array_sort(F.array_distinct("terms")).alias("terms"))
                         .where(F.size("terms") > 0))
    searches = checkpointed(asked.select("terms").distinct().withColumn("search", F.monotonically_increasing_id()))
    numbers = checkpointed(searches.select(F.explode("terms").alias("term")).distinct()
                           .withColumn("number", F.monotonically_increasing_id()))
    weights = tfidf(terms(recipes, "recipe_id", ["recipe_name", "description"], lexicon))
    known = checkpointed(weights.join(numbers, "term").groupBy("recipe_id")
                         .agg(F.collect_list(F.struct("number", "weight")).alias("found"))
                         .select("recipe_id", F.col("found.number").alias("terms"), F.col("found.weight").alias("weights")))
    numbered = checkpointed(searches.select("search", F.explode("terms").alias("term")).join(numbers, "term")
                            .groupBy("search").agg(F.collect_list("number").alias("terms")))
    scored = block_pairs(numbered, known, ("search", "recipe_id"), (SEARCHES, RECIPES), best_of_block(k),
                         "search long, recipe_id long, score double")
    best = top_k(scored, ["search"], [F.round("score", 9).desc(), F.col("recipe_id").asc()], k)
    return (asked.join(searches, "terms").join(best, "search")
            .join(recipes.select("recipe_id", "recipe_name"), "recipe_id")
            .select("text", F.col("rank").cast("int").alias("rank"), "recipe_id", "recipe_name", "score"))


def search_recipes_by_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Five recipes for each chat text that the bot cannot answer."""
    texts = unknown_texts(read_table(spark, root, "chat_events"), read_table(spark, root, "ingredient_codes"))
    return search(texts, canonical_recipes(read_table(spark, root, "recipe_docs")),
                  clean_lexicon(read_table(spark, root, "lexicon")))
