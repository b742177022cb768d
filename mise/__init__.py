"""mise: Spark jobs for a recipe search and recommendation service.

The package turns stored recipe pages, recipe documents, chat-bot events, rating
logs and questionnaire profiles into serving tables, keyword and embedding models,
ranked search answers and collaborative-filtering recommendations.

Layout:
    sources/    readers and writers with declared schemas
    functions/  column expressions (text cleaning, count parsing, numerals, HTML)
    operators/  reusable DataFrame operators (top-k, dedup, segmentation, joins)
    plans/      the jobs: each takes (spark, root) and returns a DataFrame
    streaming/  Structured Streaming versions of the ingestion and matching jobs
"""

__version__ = "0.1.0"
