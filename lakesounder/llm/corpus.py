"""Normalized representation of a documents table, shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesounder.scaling.joins import join_lookup

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _id_and_text_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("bigint"), "text": text_or_empty()}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *(column.alias(name) for name, column in _id_and_text_columns().items())
    )


class Corpus:
    """Documents with a surrogate ``key`` for joining results back, even when ids are null or duplicated.

    The key is the ``doc_id`` when that is non-null and unique. Otherwise it is a hash of the id, the text and any
    ``extra_columns``. It depends only on content, so keys are deterministic across task retries.

    ``rows`` holds every input row: key, doc_id, text, ``extra_columns``, and the original columns nested in the struct
    ``row`` to avoid name collisions. ``distinct`` is deduplicated by key, with the row count in ``copies``.
    """

    def __init__(self, docs: DataFrame, **extra_columns: Column) -> None:
        columns = _id_and_text_columns() | extra_columns
        df = docs.select(
            *(column.alias(name) for name, column in columns.items()),
            F.struct("*").alias("row"),
        )
        is_null_id = F.col("doc_id").isNull()
        ambiguous_ids_df = (
            df.groupBy("doc_id")
            .agg(F.count("*").alias("uses"))
            .filter(is_null_id | (F.col("uses") > 1))
        )
        single_copy = F.lit(1).cast("bigint")
        if ambiguous_ids_df.isEmpty():
            self.rows = df.withColumn("key", F.col("doc_id"))
            self.distinct = self.rows.withColumn("copies", single_copy)
            return

        is_ambiguous = is_null_id | F.col("uses").isNotNull()
        content_hash = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
        keyed_df = join_lookup(
            df, ambiguous_ids_df, ["doc_id"], "text", "left"
        ).withColumn(
            "key", F.when(is_ambiguous, content_hash).otherwise(F.col("doc_id"))
        )
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped_df = (
            keyed_df.filter(is_ambiguous)
            .groupBy("key", *columns)
            .agg(first_row, F.count("*").alias("copies"))
        )
        self.rows = keyed_df.drop("uses")
        self.distinct = (
            keyed_df.filter(~is_ambiguous)
            .drop("uses")
            .withColumn("copies", single_copy)
            .unionByName(deduped_df)
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents (doc_id, text, label) for training, selected by a hash of the id.

    Null ids, null labels and ids with conflicting labels are excluded. Duplicate ids keep the text that sorts first.
    """
    consistent_labels_df = (
        labels.select(F.col("doc_id").cast("bigint"), F.col(label_col).alias("given"))
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .drop("other")
    )
    texts_df = select_texts(docs)
    matched_labels_df = consistent_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
