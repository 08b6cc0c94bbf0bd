"""Approximate nearest neighbour search over a distributed inverted multi-index.

Entries are ordered by cell and split into equal-sized blocks, so a skewed cell spans many blocks. Each query visits
cells until it has enough candidates, then sends a probe to each block that contains them. A task processes one block
and a bounded group of its probes, reranking the entries in the probed cells by exact distance.
Only the codebooks and cell sizes are broadcast, and ``max_centroids`` bounds the size of both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_list_array,
    group_start_mask,
    flatten_lists,
    lists_to_matrix,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from millrace.llm.corpus import bounded_sample
from millrace.llm.multi_index import Codebooks
from millrace.storage import hint_build_side, materialize, create_empty_df, workspace

_ENTRIES_PER_CELL = 8
# Minimum number of entries to rerank per requested neighbour.
_ENTRIES_PER_NEIGHBOUR = 20
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for each valid row.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite component. Rows
    are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _assign_cells(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.cells_of(lists_to_matrix(batch["vector"])))
        )


@dataclass(frozen=True)
class _CellLayout:
    """Maps each cell's entries to blocks."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    block_size: int

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each entry a ``block`` by hashing its id to a position within its cell."""
        starts = sizes_to_offsets(self.cell_sizes)
        for batch in batches:
            cells = batch["cell"].to_numpy()
            hashes = mix64(batch["vec_id"].to_numpy().view(np.uint64))
            positions = starts[cells] + hashes.view(np.int64) % self.cell_sizes[cells]
            yield batch.append_column("block", pa.array(positions // self.block_size))

    def probe(
        self, batches: Iterable[pa.RecordBatch], entries: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and probed ``block``, listing the ``cells`` to rerank in that block."""
        starts = sizes_to_offsets(self.cell_sizes)
        sizes = self.cell_sizes.tolist()
        first_blocks = starts[:-1] // self.block_size
        block_counts = (starts[1:] - 1) // self.block_size - first_blocks + 1
        for batch in batches:
            for row, query in enumerate(lists_to_matrix(batch["vector"])):
                cells = np.sort(self.codebooks.visit(query, sizes, entries))
                blocks = concat_ranges(first_blocks[cells], block_counts[cells])
                block_starts = np.flatnonzero(group_start_mask(blocks))
                cell_lists = to_list_array(
                    np.repeat(cells, block_counts[cells]),
                    np.append(block_starts, len(blocks)),
                )
                probes = batch.take(np.full(len(block_starts), row))
                yield probes.append_column(
                    "block", pa.array(blocks[block_starts])
                ).append_column("cells", cell_lists)


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest entries in each probe's cells, excluding the query itself."""
    results = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    if len(entries) and len(probes):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors, queries = (
            lists_to_matrix(table["vector"].combine_chunks())
            for table in (entries, probes)
        )
        probed_cells, offsets = flatten_lists(probes["cells"].combine_chunks())
        cell_lists = np.split(probed_cells, offsets[1:-1])
        for query_id, query, query_cells in zip(
            probes["vec_id"].to_numpy(), queries, cell_lists, strict=True
        ):
            starts = np.searchsorted(cells, query_cells)
            rows = concat_ranges(
                starts, np.searchsorted(cells, query_cells, side="right") - starts
            )
            rows = rows[ids[rows] != query_id]
            distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[rows], distances))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized ``entries``, their block layout, and a sample for tuning searches."""

    entries: DataFrame
    layout: _CellLayout | None
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        sample_size: int = 20_000,
        max_centroids: int = 512,
        block_size: int = 4096,
    ) -> "MultiIndex":
        """Index the valid vectors (see ``select_valid_vectors``) of the most common dimension, ignoring the rest.

        Collects at most ``sample_size`` vectors to the driver: half to fit the codebooks and half to tune searches.
        """
        with workspace(embeddings.sparkSession) as store:
            vectors = store(select_valid_vectors(embeddings))
            dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
            if not (
                most_common := dim_counts.orderBy(F.desc("count"), "length").first()
            ):
                return cls(
                    create_empty_df(embeddings.sparkSession, vectors.schema),
                    None,
                    np.empty((0, 0)),
                )
            vectors = vectors.filter(F.size("vector") == most_common["length"])
            sample_table = bounded_sample(vectors, "vec_id", sample_size).toArrow()
            sample = lists_to_matrix(sample_table["vector"].combine_chunks())
            n_centroids = min(
                ceil(sqrt(most_common["count"] / _ENTRIES_PER_CELL)), max_centroids
            )
            codebooks = Codebooks.fit(sample[::2], n_centroids)

            schema = "vec_id long, vector array<double>, cell long"
            assigned = store(
                vectors.mapInArrow(partial(_assign_cells, codebooks=codebooks), schema)
            )
            counts = assigned.groupBy("cell").count().toArrow()
            cell_sizes = np.zeros(codebooks.n_cells, np.int64)
            cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
            layout = _CellLayout(codebooks, cell_sizes, block_size)
            return cls(
                materialize(assigned.mapInArrow(layout.place, f"{schema}, block long")),
                layout,
                sample[1::2],
            )

    def entries_to_visit(self, k: int, recall: float) -> int:
        """Return the number of entries to rerank, based on the fraction needed to reach ``recall`` on the sample.

        The estimate is conservative because neighbours are closer in the full dataset than in a sample.
        """
        fraction = self.layout.codebooks.share_for_recall(self.sample, k, recall)
        return max(
            ceil(fraction * self.layout.cell_sizes.sum()), _ENTRIES_PER_NEIGHBOUR * k
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        entries: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision Euclidean distance, with ties broken by the smaller id. Queries have the same
        schema as the indexed embeddings and never match their own id. Invalid queries and those of a different
        dimension return no rows. ``entries`` is the number of candidates to rerank per query, and defaults to the
        number needed to reach ``recall``.
        """
        spark = queries.sparkSession
        if not self.layout:
            return create_empty_df(spark, _NEIGHBOURS_SCHEMA)
        valid_queries = select_valid_vectors(queries).filter(
            F.size("vector") == self.sample.shape[1]
        )
        probe_fn = partial(
            self.layout.probe, entries=entries or self.entries_to_visit(k, recall)
        )
        with workspace(spark) as store:
            probes = store(
                valid_queries.mapInArrow(
                    probe_fn,
                    "vec_id long, vector array<double>, block long, cells array<long>",
                )
            )
            salt_counts = store(
                probes.groupBy("block").agg(
                    F.ceil(F.count("*") / self.layout.block_size).alias("groups")
                )
            )
            all_salts = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
            probe_salt = F.pmod(F.xxhash64("vec_id"), F.col("groups"))
            blocks = (
                self.entries.join(hint_build_side(salt_counts), "block")
                .withColumn("group", all_salts)
                .drop("groups")
            )
            probes = (
                probes.join(hint_build_side(salt_counts), "block")
                .withColumn("group", probe_salt)
                .drop("groups")
            )
            tiles = blocks.groupBy("block", "group").cogroup(
                probes.groupBy("block", "group")
            )
            candidates = tiles.applyInArrow(
                lambda a, b: _rerank(a, b, k),
                "query_id long, vec_id long, score double",
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            )
            ranked = candidates.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            return materialize(ranked.filter(F.col("rank") <= k))

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int = 10
    ) -> float:
        """Return the recall@k of ``results``, using an exhaustive search as ground truth."""
        ground_truth = self.search(queries, k, entries=self.entries.count())
        return 1 - ground_truth.join(
            results, ["query_id", "vec_id"], "left_anti"
        ).count() / max(ground_truth.count(), 1)
