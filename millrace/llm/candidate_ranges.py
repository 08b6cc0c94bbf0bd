"""From aligned runs to the few ranges of passages that are worth comparing.

A repeat has a run for every few words in every band. Runs therefore reach their documents as blocks, where they are
joined into ranges and trimmed to the ``shared_stretches``, and only what is left becomes rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import group_start_mask, mix64, sort_hashes
from millrace.llm.buckets import BLOCK_DDL, repartition_by_bucket, pack, unpack
from millrace.llm.compact_windows import PassageMatcher
from millrace.storage import Store

# Runs in one alignment that begin within a block of so many words are verified together.
BLOCK_WORDS = 512

# A document, and the words at which the first and the last passage of a stretch start.
_SEGMENT_DTYPES = (np.int64, np.int32, np.int32)
_CANDIDATE_TYPE = pa.struct(
    {
        "source_doc_id": pa.int64(),
        "shift": pa.int32(),
        "settle_first": pa.int32(),
        "settle_last": pa.int32(),
    }
)
_OUTPUT_COLUMNS = ["doc_id", "first", "count", "signature", "anchor", "candidate"]
_WORD_SENTINEL = np.iinfo(np.int32).max


class AlignedRuns(NamedTuple):
    """Runs of ``counts`` passages that start ``leads`` words before their anchors, and ``shifts`` later in a source.

    A run is ``crowded`` if its signature has more possible sources than the earliest run.
    """

    signatures: np.ndarray
    ids: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray
    counts: np.ndarray
    settles: np.ndarray
    source_ids: np.ndarray
    shifts: np.ndarray
    crowded: np.ndarray


def aligned_run_dtypes(matcher: PassageMatcher) -> tuple[type, ...]:
    """The types in which ``AlignedRuns`` are packed."""
    short = np.min_scalar_type(matcher.width).type
    return (
        np.int64,
        np.int64,
        np.int32,
        short,
        short,
        np.bool_,
        np.int64,
        np.int32,
        np.bool_,
    )


class _SegmentIndex:
    """The stretches of some documents, which may overlap. A place is numbered by its document in the upper 32 bits."""

    def __init__(self, ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> None:
        self._ids = pa.array(ids).unique()
        origins = self._origins(ids)
        order = np.argsort(origins + firsts)
        self._firsts = (origins + firsts)[order]
        self._reached = np.maximum.accumulate((origins + lasts)[order])

    def _origins(self, ids: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(ids, self._ids).fill_null(-1).to_numpy().astype(np.int64) << 32
        )

    def trimmed(
        self, ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The rows of the ranges that meet a stretch, and the first and last of their passages that lie in one."""
        origins = self._origins(ids)
        begins = np.searchsorted(self._reached, origins + firsts)
        ends = np.searchsorted(self._firsts, origins + lasts, side="right")
        rows = np.flatnonzero(begins < ends)
        lowest = self._firsts[begins[rows]] - origins[rows]
        highest = self._reached[ends[rows] - 1] - origins[rows]
        return rows, np.maximum(firsts[rows], lowest), np.minimum(lasts[rows], highest)


def _build_candidate_batch(
    runs: AlignedRuns, stretches: _SegmentIndex
) -> pa.RecordBatch:
    """One range for the runs of an alignment that begin in the same block of words."""
    rows = np.flatnonzero((runs.ids != runs.source_ids) | (runs.shifts != 0))
    firsts = (runs.anchors - runs.leads).astype(np.int32)
    keys = (runs.ids, runs.source_ids, runs.shifts, firsts // BLOCK_WORDS)
    hashes = np.zeros(len(rows), np.uint64)
    for key in keys:
        hashes = mix64(hashes + key[rows].astype(np.uint64))
    rows = rows[sort_hashes(hashes.view(np.int64))[1]]
    opens = np.flatnonzero(group_start_mask(*(key[rows] for key in keys)))
    firsts = firsts[rows]
    settles = runs.settles[rows]
    heads = rows[opens]
    lasts = firsts + runs.counts[rows].astype(np.int32) - 1
    settle_firsts = np.minimum.reduceat(
        np.where(settles, firsts, _WORD_SENTINEL), opens
    )
    settle_lasts = np.maximum.reduceat(np.where(settles, lasts, -1), opens)
    settle_firsts[settle_lasts < 0] = 0

    extents = np.minimum.reduceat(firsts, opens), np.maximum.reduceat(lasts, opens)
    kept, firsts, lasts = stretches.trimmed(runs.ids[heads], *extents)
    fields = [
        own[kept]
        for own in (
            runs.source_ids[heads],
            runs.shifts[heads],
            settle_firsts,
            settle_lasts,
        )
    ]
    columns = [
        runs.ids[heads[kept]],
        *np.array([firsts, lasts - firsts + 1], dtype=np.int32),
    ]
    columns += [pa.nulls(len(kept), pa.int64()), pa.nulls(len(kept), pa.int32())]
    return pa.record_batch(
        [*columns, pa.StructArray.from_arrays(fields, type=_CANDIDATE_TYPE)],
        _OUTPUT_COLUMNS,
    )


def _build_hot_run_batch(
    runs: AlignedRuns, stretches: _SegmentIndex, width: int
) -> pa.RecordBatch:
    """The crowded runs whose anchor lies in a passage that may match, with those of a document together."""
    rows = np.flatnonzero(runs.crowded)
    rows = rows[sort_hashes(mix64(runs.ids[rows].view(np.uint64)).view(np.int64))[1]]
    rows = rows[
        stretches.trimmed(
            runs.ids[rows], runs.anchors[rows] - width + 1, runs.anchors[rows]
        )[0]
    ]
    passages = np.array(
        [runs.anchors[rows] - runs.leads[rows], runs.counts[rows]], dtype=np.int32
    )
    columns = [
        runs.ids[rows],
        *passages,
        runs.signatures[rows],
        runs.anchors[rows],
        pa.nulls(len(rows), _CANDIDATE_TYPE),
    ]
    return pa.record_batch(columns, _OUTPUT_COLUMNS)


def _key_segments_by_document(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        yield [
            batch[name].to_numpy()
            for name in ("doc_id", "doc_id", "from_word", "to_word")
        ]


def _select_bucket_runs(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[pa.RecordBatch]:
    """The candidates and then the crowded runs of a bucket of documents."""
    held = list(batches)
    runs = AlignedRuns(
        *unpack(
            (own.filter(own["has_runs"]) for own in held), aligned_run_dtypes(matcher)
        )
    )
    stretches = _SegmentIndex(
        *unpack(
            (own.filter(pc.invert(own["has_runs"])) for own in held), _SEGMENT_DTYPES
        )
    )
    yield _build_candidate_batch(runs, stretches)
    yield _build_hot_run_batch(runs, stretches, matcher.width)


def find_candidates_and_hot_runs(
    runs: DataFrame,
    stretches: DataFrame,
    matcher: PassageMatcher,
    buckets: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """From blocks of ``AlignedRuns``, keyed by document, the candidates and the crowded runs within ``stretches``.

    A candidate is an aligned range of passages, from the one at word ``first`` to the one at ``last``, which both may
    match.
    """
    packed = stretches.mapInArrow(
        lambda batches: pack(
            _key_segments_by_document(batches), _SEGMENT_DTYPES, buckets
        ),
        BLOCK_DDL,
    )
    blocks = runs.withColumn("has_runs", F.lit(True)).union(
        packed.withColumn("has_runs", F.lit(False))
    )
    schema = (
        "doc_id long, first int, count int, signature long, anchor int, "
        "candidate struct<source_doc_id: long, shift: int, settle_first: int, settle_last: int>"
    )
    selected = store(
        repartition_by_bucket(blocks, buckets).mapInArrow(
            partial(_select_bucket_runs, matcher=matcher), schema
        )
    )
    is_run = F.col("anchor").isNotNull()
    last = F.col("first") + F.col("count") - 1
    candidates = selected.filter(~is_run).select(
        "doc_id", "candidate.*", "first", last.alias("last")
    )
    overlaps = (F.col("doc_id") == F.col("source_doc_id")) & (
        F.col("shift") > -matcher.passage_words
    )
    return candidates.withColumn("overlaps", overlaps), selected.filter(is_run).drop(
        "candidate"
    )
