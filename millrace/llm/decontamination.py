"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item has a very low Jaccard similarity with a long document that contains it, so no single signature length
or similarity threshold works for all sizes. As in LSH Ensemble (Zhu et al., VLDB 2016), the indexed sets are
partitioned by size, and each partition derives its search parameters from the containment threshold and its size bounds.

Signatures are bottom-k MinHash: a set's smallest shingle hashes. An item's signature length is the number of shingles
that the partition's largest item may miss, plus the required number of matching hashes. A document's signature for a
partition is all of its hashes up to the maximum in that partition's index, so it grows with the document. Candidate
generation therefore has no false negatives. Candidates are verified against the actual shingles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.llm.corpus import text_or_empty, deduplicate_documents
from millrace.operators.joins import bloom_filter_join
from millrace.storage import hint_build_side, materialize, create_empty_df, workspace

_LEAKS_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long, containment double"


def _tokenize(column_name: str) -> Column:
    """Split text into lowercase alphanumeric tokens, so that matching ignores case, punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(column_name), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def _explode_shingles(texts: DataFrame, key: str, widths: Column) -> DataFrame:
    """Explode texts into one row per ``shingle`` for each of the ``widths``, with the word count as ``n_words``."""
    tokenized = texts.select(key, _tokenize("text").alias("words")).select(
        "*", F.explode(widths).alias("width")
    )
    n_words, width = F.size("words"), F.col("width")
    starts = F.when(
        width.between(1, n_words), F.sequence(F.lit(1), n_words - width + 1)
    )
    exploded = tokenized.select("*", F.explode(starts).alias("start"))
    shingle = F.array_join(F.slice("words", F.col("start"), width), " ")
    return exploded.select(
        key, "width", n_words.alias("n_words"), shingle.alias("shingle")
    )


def _required(size: Column, threshold_percent: int) -> Column:
    """Return how many of an item's ``size`` shingles a document must contain to meet the threshold."""
    return F.ceil(size * threshold_percent / 100).cast("int")


def _items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's set of ``shingles``, its ``size`` and its ``partition`` (a power-of-two size bucket)."""
    texts = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).dropna(
        subset="item_id"
    )
    texts = texts.groupBy("item_id").agg(F.max("text").alias("text"))
    shingles = _explode_shingles(
        texts, "item_id", F.array(F.least(F.size("words"), F.lit(shingle_words)))
    )
    shingle_sets = shingles.groupBy("item_id", "width").agg(
        F.collect_set("shingle").alias("shingles")
    )
    return shingle_sets.withColumn("size", F.size("shingles")).withColumn(
        "partition", F.length(F.bin("size"))
    )


def _index(items: DataFrame, threshold_percent: int, min_matches: int) -> DataFrame:
    """Build an index with one row per ``minhash`` in each item's signature, and the minimum hits a candidate needs."""
    bounds = items.groupBy("partition").agg(F.max("size").alias("upper"))
    length = F.col("upper") - _required(F.col("upper"), threshold_percent) + min_matches
    signature = F.slice(
        F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle))),
        1,
        length,
    )
    # Safe to broadcast: there is one partition per bit length of the size, so at most 31 rows.
    signatures = items.join(F.broadcast(bounds), "partition").withColumn(
        "signature", signature
    )
    max_misses = F.col("size") - _required(F.col("size"), threshold_percent)
    min_hits = (F.size("signature") - max_misses).alias("least_hits")
    return signatures.select(
        "partition",
        "width",
        "item_id",
        "size",
        min_hits,
        F.explode("signature").alias("minhash"),
    )


def _document_signatures(shingles: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Compute each document's min-hashes for every partition whose smallest item it is long enough to match."""
    hashed = shingles.select(
        "doc_id", "n_words", F.explode(F.array(F.xxhash64("shingle"))).alias("minhash")
    )
    eligible_partitions = (
        F.when(
            (F.col("n_words") >= row.least_words) & (F.col("minhash") <= row.ceiling),
            row.partition,
        )
        for row in partitions
    )
    return hashed.select(
        "doc_id", "minhash", F.explode(F.array(*eligible_partitions)).alias("partition")
    ).dropna()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 80,
    min_matches: int = 3,
) -> DataFrame:
    """Find all document-item pairs where the document contains at least ``threshold_percent`` of the item's shingles.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio ``containment``. Requiring
    more matching min-hashes (``min_matches``) gives longer signatures and fewer candidates, but the same result.

    An item with fewer words than a shingle must appear in full. Null texts and texts without words match nothing. Null
    and duplicate ids, including item ids, are handled as in ``deduplicate_documents``.
    """
    texts = deduplicate_documents(documents)
    with workspace(documents.sparkSession) as store:
        items = store(_items(benchmark, shingle_words))
        index = store(_index(items, threshold_percent, min_matches))
        min_words = _required(F.min("size"), threshold_percent).alias("least_words")
        bounds = (
            min_words,
            F.max("minhash").alias("ceiling"),
            F.collect_set("width").alias("widths"),
        )
        partitions = index.groupBy("partition").agg(*bounds).collect()
        if not partitions:
            return create_empty_df(documents.sparkSession, _LEAKS_SCHEMA)
        widths = F.lit(sorted({width for row in partitions for width in row.widths}))

        signatures = _document_signatures(
            _explode_shingles(texts, "doc_id", widths), partitions
        )
        hits = bloom_filter_join(signatures, index, ["partition", "minhash"]).groupBy(
            "doc_id", "item_id", "least_hits"
        )
        hit_counts = hits.agg(F.count_distinct("minhash").alias("hits"))
        candidates = store(
            hit_counts.filter(F.col("hits") >= F.col("least_hits")).select(
                "doc_id", "item_id"
            )
        )

        doc_shingles = _explode_shingles(
            texts.join(hint_build_side(candidates), "doc_id", "left_semi"),
            "doc_id",
            widths,
        )
        item_shingles = candidates.join(hint_build_side(items), "item_id").withColumn(
            "shingle", F.explode("shingles")
        )
        shared_counts = (
            item_shingles.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
            .groupBy("doc_id", "item_id", "size")
            .count()
        )
        leaks = shared_counts.filter(
            F.col("count") >= _required(F.col("size"), threshold_percent)
        )
        sizes = F.col("count").alias("shared_shingles"), F.col("size").cast(
            "long"
        ).alias("item_shingles")
        containment = (F.col("count") / F.col("size")).alias("containment")
        return materialize(leaks.select("doc_id", "item_id", *sizes, containment))
