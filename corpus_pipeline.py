"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, sanitise, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. All but the last stage return the ``documents`` schema and drop extra columns.
Null text is treated as empty, nulls in other columns pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus import read_corpus_table, deduplicate_by_id
from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import cluster_near_duplicates
from millrace.llm.prefix_bpe import Tokenizer, encode_documents, read_ranks
from millrace.llm.queries import (
    QUALITY_THRESHOLD,
    VOCABULARY_FILE,
    train_corpus_classifier,
)
from millrace.llm.sanitisation import sanitise
from millrace.session import start_session
from millrace.storage import hint_build_side, materialize, workspace

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return docs.join(
        hint_build_side(materialize(excluded_df.select("doc_id"))),
        "doc_id",
        "left_anti",
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. All rows are kept if there are no training labels."""
    scored_df = train_corpus_classifier(spark, sf_dir).score(docs, *OUTPUT_COLUMNS[1:])
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select(*OUTPUT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null IDs, deduplicate by ID, and keep the document with the lowest ID in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs.select(*OUTPUT_COLUMNS))
    return _exclude_documents(
        docs, cluster_near_duplicates(docs).filter(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null IDs, deduplicate by ID, and remove documents that contain a benchmark item."""
    docs = deduplicate_by_id(docs.select(*OUTPUT_COLUMNS))
    return _exclude_documents(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that could reveal it, then recompute ``n_chars``. No rows are dropped."""
    return (
        sanitise(docs, "lang", "source")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*OUTPUT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text``."""
    encoded_df = encode_documents(docs, Tokenizer(spark, read_ranks(VOCABULARY_FILE)))
    return encoded_df.withColumn("text", F.col("decoded").cast("string")).drop(
        "decoded"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    corpus_dir, output_dir = sys.argv[1:]
    run(start_session(), corpus_dir).write.parquet(output_dir)
