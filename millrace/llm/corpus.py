"""Helpers for reading corpus tables and preparing documents as operator input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import configure


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read one of the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return configure(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias(column_name)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the maximum row per id, using struct ordering.

    Full rows are shuffled only if a check on the id column finds duplicates.
    """
    df = df.dropna(subset="doc_id")
    if df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return df
    return (
        df.groupBy("doc_id")
        .agg(F.max(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id``, for operators that use the id as a unique key.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    All other columns are dropped to avoid name collisions.
    """
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), text_or_empty())
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes of the unique ``key``, sorted by hash.

    Rows very unlikely to be selected are filtered out map-side, so the input to the final sort is small at any scale.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )
