"""Cluster near-duplicate documents using b-bit MinHash, verifying matches against full shingle sets.

Documents with identical shingle sets are collapsed to one representative. Documents that share an LSH bucket in any
band are candidates. Candidates are compared in bounded-size groups (*tiles*), first by packed signature and then, only
if the signatures are similar, by text. Each tile emits a spanning forest rather than all matching pairs. Two passes
handle buckets of any size:

1. Hash-partition each bucket into blocks and process each block as a tile. This resolves all but oversized buckets,
   and connects a large cluster of near-duplicates in linear time because each band partitions it differently.
2. In oversized buckets that still contain multiple components, compare each block of documents outside the largest
   component with every block in the bucket. Documents with too many unique shingles to match are pruned first, which
   eliminates buckets caused by shared boilerplate.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import rebatch_by_text_size
from millrace.llm.bbit_minhash import BBitMinHash
from millrace.llm.components import connected_components
from millrace.llm.corpus import deduplicate_documents
from millrace.llm.shingles import shingle_sets
from millrace.operators.joins import lookup_join
from millrace.storage import Store, hint_build_side, materialize, workspace

# When sizing blocks, a document counts as one unit plus one for every this many shingles.
_SHINGLES_PER_SIZE_UNIT = 2000


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        yield pa.record_batch([doc_ids, shingles.view(np.int64)], ["doc_id", "shingle"])


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "band"), F.col(block_count_col))


class _ComponentFinder:
    """Finds connected components among documents with distinct shingle sets."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        minhash: BBitMinHash,
        block_size: int,
        store: Store,
    ):
        self._minhash = minhash
        self._block_size = block_size
        self._store = store
        self._texts, self._sketches = texts, sketches

    def components(self) -> DataFrame:
        """Return the components of the near-duplicate graph. See ``connected_components``."""
        bucketed = self._sketches.select(
            "doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
        )
        buckets = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"), self._blocks().alias("blocks")
        )
        candidates = self._store(
            lookup_join(
                bucketed, buckets.filter(F.col("size") > 1).drop("size"), ["bucket"]
            )
        )
        tile_cols = {
            "tile": F.xxhash64("bucket", _assign_block("blocks")),
            "component": F.col("doc_id"),
            "side": F.col("doc_id"),
        }
        components = connected_components(
            self._links(candidates.withColumns(tile_cols)), self._store
        )

        oversized = _with_component(
            candidates.filter(F.col("blocks") > 1), components, "doc_id"
        )
        unresolved = self._store(self._undecided(oversized))
        if unresolved.isEmpty():
            return components
        unresolved = self._store(
            self._undecided(self._able_to_link(unresolved.drop("largest")))
        )
        return connected_components(
            components.union(self._links(self._across_blocks(unresolved))), self._store
        )

    def _blocks(self, condition: Column | None = None) -> Column:
        """Return the number of blocks a group needs, counting only documents that match ``condition`` if given."""
        weight = F.least(
            1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SIZE_UNIT),
            F.lit(self._block_size),
        )
        return F.ceil(
            F.sum(
                weight if condition is None else F.when(condition, weight).otherwise(0)
            )
            / self._block_size
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return verified edges between documents in each ``tile`` that differ in both ``component`` and ``side``."""
        with_signatures = assignments.join(
            self._sketches.select("doc_id", "signature", "buckets"), "doc_id"
        )
        member = F.struct("doc_id", "component", "side", "signature", "buckets")
        tiles = with_signatures.groupBy("tile", "band").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        schema = "tile long, doc_id long, component long, partners array<long>"
        candidates = self._store(tiles.mapInArrow(self._minhash.screen, schema))

        member = F.struct("doc_id", "component", "partners", "text")
        with_texts = self._texts.join(
            hint_build_side(candidates), "doc_id"
        ).repartition("tile")
        tiles = with_texts.groupBy("tile").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )
        return tiles.mapInArrow(self._minhash.confirm, "node long, other long")

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets with multiple components, adding each bucket's ``largest`` component."""
        sizes = members.groupBy("bucket", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        unresolved = (
            sizes.groupBy("bucket")
            .agg(largest, F.count("*").alias("components"))
            .filter(F.col("components") > 1)
        )
        return lookup_join(members, unresolved.drop("components"), ["bucket"])

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune documents that share too few shingles with all other members combined to reach the threshold."""
        texts = self._texts.join(
            hint_build_side(self._store(members.select("doc_id").distinct())), "doc_id"
        )
        explode_fn = partial(_explode_shingles, width=self._minhash.shingle_words)
        by_shingle = texts.mapInArrow(explode_fn, "doc_id long, shingle long").groupBy(
            "shingle"
        )
        singletons = by_shingle.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        ).filter(F.col("holders") == 1)
        with_counts = lookup_join(
            members,
            singletons.groupBy("doc_id").agg(F.count("*").alias("own")),
            ["doc_id"],
            "left",
        )
        n_shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
        return self._store(
            with_counts.filter(
                100 * n_shared >= self._minhash.threshold_percent * F.col("n_shingles")
            )
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Assign documents to tiles that pair each outer block with every block in its bucket.

        Outer blocks contain the documents outside the largest component and are numbered first.
        """
        is_outer = F.col("component") != F.col("largest")
        block_counts = self._blocks(is_outer).alias("outer"), self._blocks(
            ~is_outer
        ).alias("inner")
        with_counts = lookup_join(
            members, members.groupBy("bucket").agg(*block_counts), ["bucket"]
        )
        block = F.when(is_outer, _assign_block("outer")).otherwise(
            F.col("outer") + _assign_block("inner")
        )
        paired_blocks = F.sequence(
            F.lit(0), F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0) - 1
        )
        block_pairs = with_counts.withColumn("block", block).withColumn(
            "met", F.explode(paired_blocks)
        )
        tile = F.xxhash64("bucket", F.least("block", "met"), F.greatest("block", "met"))
        side = F.when(F.col("block") == F.col("met"), F.col("doc_id")).otherwise(
            F.col("block")
        )
        return block_pairs.withColumns({"tile": tile, "side": side})


def cluster_near_duplicates(
    documents: DataFrame, minhash: BBitMinHash | None = None, block_size: int = 256
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept``.

    ``block_size`` is the approximate number of typical-length documents per block. It bounds memory and does not
    affect the result. A text shorter than the shingle width yields one shingle. A null text, or one without words,
    has no shingles and matches nothing. Null and duplicate ids are handled as in ``deduplicate_documents``.
    """
    minhash = minhash or BBitMinHash()
    texts = deduplicate_documents(documents)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, buckets array<long>"
    with workspace(documents.sparkSession) as store:
        sketches = store(texts.mapInArrow(minhash.sketch, schema))
        canonical_ids = store(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        distinct_sketches = store(
            sketches.join(
                canonical_ids.hint("shuffle_hash"),
                F.col("doc_id") == F.col("first"),
                "left_semi",
            )
        )
        components = _ComponentFinder(
            texts, distinct_sketches, minhash, block_size, store
        ).components()

        members = sketches.join(canonical_ids, "digest", "left").withColumn(
            "first", F.coalesce("first", "doc_id")
        )
        clusters = _with_component(members, components, "first").withColumnRenamed(
            "component", "component_id"
        )
        is_representative = F.col("doc_id") == F.col("component_id")
        return materialize(
            clusters.select(
                "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
            )
        )
