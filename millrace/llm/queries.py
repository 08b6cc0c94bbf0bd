"""Queries that run each operator on a full corpus table and summarise the results as counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bbit_minhash import BBitMinHash
from millrace.llm.corpus import read_corpus_table
from millrace.llm.decontamination import find_leaks
from millrace.llm.near_duplicates import cluster_near_duplicates
from millrace.llm.neighbours import MultiIndex
from millrace.llm.prefix_bpe import Tokenizer, encode_documents, read_ranks
from millrace.llm.quality import QualityClassifier
from millrace.llm.repeated_bytes import remove_repeated_bytes
from millrace.llm.repeated_passages import find_repeated_passages
from millrace.llm.sanitisation import PATTERN_KINDS, sanitise
from millrace.llm.secret_ownership import KNOWN_KINDS, scan_secrets
from millrace.llm.spans import format_spans, filter_by_kind
from millrace.llm.text_density import extract_main_text

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Minimum score for a high-quality document. Below 0.5 because dropping a good document is worse than keeping a bad one.
QUALITY_THRESHOLD = 0.3


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_corpus_classifier(spark: SparkSession, corpus_dir: str) -> QualityClassifier:
    """Train a classifier on the corpus's quality labels, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityClassifier.fit(
        read_corpus_table(spark, corpus_dir, "documents"),
        labels.filter(~_is_held_out()),
    )


def _span_summary(spans: Column, pattern_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the purely pattern-based spans, plus all spans formatted as text."""
    counts = [
        F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(spans, *pattern_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents"), BBitMinHash(shingle_words=4)
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the spans of personal data (PII) in each document, including terms that could reveal it."""
    sanitised = sanitise(read_corpus_table(spark, corpus_dir, "documents"))
    return sanitised.select("doc_id", *_span_summary(F.col("spans"), PATTERN_KINDS))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether it was held out from training."""
    scored = train_corpus_classifier(spark, corpus_dir).score(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer(spark, read_ranks(VOCABULARY_FILE, tokenizer_dir))
    return encode_documents(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find which documents contain which benchmark items."""
    return find_leaks(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are near duplicates of earlier text, along with their sources."""
    return find_repeated_passages(read_corpus_table(spark, corpus_dir, "documents"))


def repeated_byte_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(
        read_corpus_table(spark, corpus_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find and classify secrets in each document, using ``source`` as the owner and ``doc_id`` as the repository."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    findings = F.col("findings")

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter(findings, lambda finding: finding["verdict"] == verdict)

    return scan_secrets(documents, owner="source", repository="doc_id").select(
        "doc_id",
        *_span_summary(findings, KNOWN_KINDS),
        *(
            F.size(filter_by_verdict(verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example", "placeholder")
        ),
        format_spans(filter_by_verdict("live")).alias("live_spans"),
    )
