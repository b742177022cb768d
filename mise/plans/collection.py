"""The stored recipe collection: merging fresh extractions, CSV hand-off, images.

The collection holds one document per (recipe id, sub-category).  A merge keeps
a freshly extracted document over a stored one; among stored copies of a key it
keeps the most popular, ties to the row sorting lowest over all fields.  The
choice is a ``min_by`` per key (a partial aggregate), so it is deterministic and
rerunning a merge with the same pages changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions.counts import parse_likes, parse_views
from mise.functions.text import trim_ws
from mise.plans.catalog import write_catalog
from mise.plans.extract import KEYED_COLUMNS, keyed_recipes, write_extracted
from mise.session import output_dir, state_dir
from mise.sources.store import checkpointed
from mise.sources.tables import RECIPE_DOCS, read_table, table_path

MERGE_COLUMNS = ["recipe_id", "subcategory_id", "recipe_name", "like_stat", "preview", "url",
                 "source"]
# Marker for a null field in the CSV hand-off; an empty string is written as "".
CSV_NULL = "\\N"
NESTED = {"ingredient": RECIPE_DOCS["ingredient"].dataType,
          "cooking_steps": RECIPE_DOCS["cooking_steps"].dataType}


def merge(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Upsert ``extracted`` into ``stored`` by (trimmed recipe id, sub-category)."""
    def tagged(df: DataFrame, source: str, priority: int) -> DataFrame:
        return df.select(*[trim_ws(F.col(c)).alias(c) if c == "recipe_id" else F.col(c)
                           for c in KEYED_COLUMNS]).select(
            "*", F.lit(source).alias("source"), F.lit(priority).alias("_priority"))

    rows = tagged(extracted, "extracted", 0).unionByName(tagged(stored, "stored", 1))
    total = F.coalesce(parse_likes(F.col("like_stat")), F.lit(0)) + F.coalesce(
        parse_views(F.col("preview")), F.lit(0))
    value_cols = [c for c in KEYED_COLUMNS if c not in ("recipe_id", "subcategory_id")]
    row = F.struct(*[F.col(c) for c in value_cols + ["source"]])
    order = F.struct(F.col("_priority"), F.negative(total), *[F.col(c) for c in KEYED_COLUMNS])
    picked = (rows.groupBy("recipe_id", "subcategory_id")
              .agg(F.min_by(row, order).alias("_r")))
    return picked.select("recipe_id", "subcategory_id",
                         *[F.col("_r")[c].alias(c) for c in value_cols + ["source"]])


def export_csv(docs: DataFrame, path: str) -> None:
    """Documents to CSV with a header; nested fields as JSON text (overwriting)."""
    def plain(c: str) -> Column:
        # One more backslash keeps a text such as \\N apart from the null marker.
        return F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c)

    out = docs.select(*[F.to_json(c).alias(c) if c in NESTED else plain(c)
                        for c in RECIPE_DOCS.fieldNames()])
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
     .option("nullValue", CSV_NULL).option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV hand-off with the declared schema; split off rows that fail to decode."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RECIPE_DOCS.fieldNames()])
    raw = (spark.read.schema(text_schema).option("header", True).option("multiLine", True)
           .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE")
           .option("nullValue", CSV_NULL).option("emptyValue", "").csv(path))
    plain = lambda c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(
        F.col(c)).alias(c)
    decoded = raw.select(*[F.from_json(c, t).alias(c) if c in NESTED else plain(c)
                           for c, t in ((c, NESTED.get(c)) for c in RECIPE_DOCS.fieldNames())],
                         *[F.col(c).alias(f"_raw_{c}") for c in NESTED])
    failed = F.filter(F.array(*[F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c))
                                for c in NESTED]), lambda x: x.isNotNull())
    tagged = decoded.withColumn("_failed", failed)
    good = tagged.where(F.size("_failed") == 0).select(*RECIPE_DOCS.fieldNames())
    bad = tagged.where(F.size("_failed") > 0).select(
        *[F.col(f"_raw_{c}").alias(c) if c in NESTED else F.col(c) for c in RECIPE_DOCS.fieldNames()],
        F.concat(F.lit("undecodable: "), F.array_join("_failed", ", ")).alias("reason"))
    return good, bad


def image_records(pages: DataFrame) -> DataFrame:
    """(site, image_key, recipe_id, file_name, img_url) of extracted recipe images.

    Site-a images are keyed by recipe id, site-b images by the file name of the URL.
    """
    from mise.plans.extract import flat_recipes

    keyed, _ = keyed_recipes(pages)
    flat, _ = flat_recipes(pages)
    a = keyed.select(F.lit("a").alias("site"), "recipe_id", "img_url").distinct()
    b = flat.select(F.lit("b").alias("site"), F.lit(None).cast("string").alias("recipe_id"),
                    "img_url").distinct()
    both = a.unionByName(b).withColumn("file_name", F.substring_index("img_url", "/", -1))
    return both.withColumn(
        "image_key", F.when(F.col("site") == "a", F.col("recipe_id")).otherwise(F.col("file_name")))


def ingest_new_images(spark: SparkSession, images: DataFrame, store: str) -> DataFrame:
    """Append images whose key is new to the store; returns the rows added.

    Of several images with one new key, the one with the lowest URL is kept."""
    from mise.sources.store import table_exists

    fresh = images.groupBy("site", "image_key").agg(F.min_by(
        F.struct("recipe_id", "file_name", "img_url"), "img_url").alias("first")).select(
        "site", "image_key", "first.*")
    if table_exists(spark, store):
        fresh = fresh.join(spark.read.parquet(store).select("site", "image_key"),
                           ["site", "image_key"], "left_anti")
    fresh = checkpointed(fresh.withColumn("stored_at", F.current_timestamp()))
    fresh.write.mode("append").partitionBy("site").parquet(store)
    return fresh


# Jobs ---------------------------------------------------------------------------

def merged_collection(spark: SparkSession, root: str) -> DataFrame:
    """Extract site-a pages, merge into the stored documents and write the collection."""
    pages = read_table(spark, root, "crawl_pages")
    records, bad = keyed_recipes(pages)
    extracted = write_extracted(records, bad, output_dir(spark, root, "extract", "keyed"),
                                "subcategory_id").select(*KEYED_COLUMNS)
    merged = merge(read_table(spark, root, "recipe_docs"), extracted)
    merged = checkpointed(merged)
    merged.write.mode("overwrite").parquet(output_dir(spark, root, "collection"))
    return merged


def merge_extracted_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return merged_collection(spark, root).select(*MERGE_COLUMNS)


def refresh_catalog_from_pages_job(spark: SparkSession, root: str) -> DataFrame:
    collection = merged_collection(spark, root).select(*KEYED_COLUMNS)
    tables = write_catalog(collection, output_dir(spark, root, "refreshed_catalog"))
    return tables["recipe_ingredient"]


def export_recipes_csv_job(spark: SparkSession, root: str) -> DataFrame:
    path = output_dir(spark, root, "export", "recipes_csv")
    export_csv(read_table(spark, root, "recipe_docs"), path)
    good, bad = read_csv(spark, path)
    bad.write.mode("overwrite").parquet(output_dir(spark, root, "export", "quarantine"))
    return checkpointed(good)


def ingest_images_job(spark: SparkSession, root: str) -> DataFrame:
    store = state_dir(spark, table_path(root, "crawl_pages"), "images")
    ingest_new_images(spark, image_records(read_table(spark, root, "crawl_pages")), store)
    return checkpointed(spark.read.parquet(store))


