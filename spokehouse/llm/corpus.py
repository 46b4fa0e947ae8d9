"""Text feed definitions and shared document helpers.

Operators that compare documents require an integer id per document and apply the same rules: rows
with a null id are dropped, rows with the same id are deduplicated by keeping the lexicographically
greatest text, and null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from spokehouse.sources.feeds import Feed

DOCUMENTS = Feed(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Feed("pages", "page_id BIGINT, url STRING, html STRING")
CONVERSATIONS = Feed(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_documents(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text`` and the original ``row``.

    The original columns are nested in a struct to avoid name collisions. Only the ids are shuffled,
    unless duplicate ids are found.
    """
    documents = df.select(
        col(id_col).cast("bigint").alias("doc_id"),
        null_to_empty(text_col).alias("text"),
        struct("*").alias("row"),
    ).filter("doc_id IS NOT NULL")
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    max_text_row = max_by(struct("*"), "text").alias("document")
    return documents.groupBy("doc_id").agg(max_text_row).select("document.*")


def join_by_id(documents: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ``doc_id`` with a table that grows with the corpus.

    The table is never broadcast, so the query plan is the same at any scale.
    """
    return documents.join(other.hint("merge"), "doc_id", how)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the original rows of ``documents`` whose ``doc_id`` is not in ``excluded``."""
    return join_by_id(documents, excluded.select("doc_id"), "left_anti").select("row.*")
