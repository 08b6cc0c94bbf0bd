"""Near-duplicate passage detection using compact windows.

Each run of passages is aligned with the earliest run that has the same signature, so the candidate count is linear
rather than quadratic in the number of documents sharing a passage. Candidates are verified by comparing shingles.
Identical passages are aligned with the same source, so they all match or all fail. Those that fail are compared with
each other by content, so a signature collision with an earlier passage cannot hide an exact duplicate. Passages that
remain uncovered are then compared with all other earlier runs of their signatures (see ``crowded_runs``), so a
collision cannot hide a near duplicate either. Shingles are fetched only for candidates and runs that overlap a
segment from ``find_shared_segments``, since no others can match.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_binary_array,
    group_start_mask,
    min_pair_per_group,
    sizes_to_offsets,
    slice_by_weight,
    concat_ranges,
    recurs,
    sort_hashes,
    rebatch_by_text_size,
)
from millrace.llm.buckets import (
    BLOCK_SCHEMA,
    BLOCK_DDL,
    bucket_count,
    repartition_by_bucket,
    pack,
    unpack,
)
from millrace.llm.candidate_ranges import (
    BLOCK_WORDS,
    AlignedRuns,
    aligned_run_dtypes,
    find_candidates_and_hot_runs,
)
from millrace.llm.compact_windows import SLACK, PassageMatcher, pad_shingles
from millrace.llm.corpus import deduplicate_documents
from millrace.llm.crowded_runs import cut_surroundings, match_open_passages
from millrace.llm.shared_stretches import find_shared_segments
from millrace.llm.shingles import shingle_sequences
from millrace.llm.spans import let, matches, replaced, span
from millrace.storage import (
    Store,
    is_broadcastable,
    hint_build_side,
    materialize,
    workspace,
)

_SHINGLES_PER_BATCH = 500_000
_RESULTS_PER_BATCH = 400_000
_SURROUNDING_SHINGLES_PER_TASK = 4_000_000
# The document, its source, and the word offset of the source passage relative to the document's passage.
_ALIGNMENT_KEYS = ["doc_id", "source_doc_id", "shift"]
_MATCH_SCHEMA = (
    "doc_id long, source_doc_id long, shift int, first int, last int, similarity double"
)
# A passage's content hash, document id and start word.
_CONTENT_DTYPES = (np.int64, np.int64, np.int32)


def _run_dtypes(matcher: PassageMatcher) -> tuple[type, ...]:
    """Return the dtypes of a run's signature, doc id, anchor, anchor offset, count, period and exact-match flag."""
    return (
        np.int64,
        np.int64,
        np.int32,
        *[np.min_scalar_type(matcher.width).type] * 3,
        np.bool_,
    )


def _key_runs_by_signature(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[list[np.ndarray]]:
    """Yield runs keyed by signature. Periodic runs need no co-location, so they are distributed by position."""
    for runs in matcher.runs(batches):
        signatures, ids, bands, anchors, starts, counts, periods = (
            column.to_numpy() for column in runs.columns
        )
        # The first band covers every passage, so only that band handles periodic runs and the exact-match fallback.
        is_first_band, keys = bands == 0, np.where(
            periods > 0, (ids << 32) + anchors, signatures
        )
        keep_mask = is_first_band | (periods == 0)
        yield [
            column[keep_mask]
            for column in (
                keys,
                signatures,
                ids,
                anchors,
                anchors - starts,
                counts,
                periods,
                is_first_band,
            )
        ]


def _group_duplicate_keys(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return duplicate-key row indices in key order, a group-start mask, and each key's earliest id and position."""
    sorted_keys, order = sort_hashes(keys)
    duplicate_indices = np.flatnonzero(recurs(sorted_keys))
    rows = order[duplicate_indices]
    is_group_start = group_start_mask(sorted_keys[duplicate_indices])
    return (
        rows,
        is_group_start,
        *min_pair_per_group(is_group_start, ids[rows], positions[rows]),
    )


def _align_runs(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher
) -> Iterator[list[np.ndarray]]:
    """Yield a bucket's runs that have an earlier source or are hot, keyed by document.

    A run is hot (``crowded``) if more than two runs share its signature. The earliest run is its own source.
    """
    signatures, ids, anchors, anchor_offsets, counts, periods, is_first_band = unpack(
        batches, _run_dtypes(matcher)
    )
    aperiodic = np.flatnonzero(periods == 0)
    periodic = np.flatnonzero(periods > 0)
    duplicates, is_group_start, source_ids, source_anchors = _group_duplicate_keys(
        signatures[aperiodic], ids[aperiodic], anchors[aperiodic]
    )
    rows = np.append(aperiodic[duplicates], periodic)
    group_ids = np.cumsum(is_group_start)
    runs = AlignedRuns(
        *(
            column[rows]
            for column in (
                signatures,
                ids,
                anchors,
                anchor_offsets,
                counts,
                is_first_band,
            )
        ),
        source_ids=np.append(source_ids, ids[periodic]),
        shifts=np.append(source_anchors, anchors[periodic] - periods[periodic])
        - anchors[rows],
        crowded=np.pad(np.bincount(group_ids)[group_ids] > 2, (0, len(periodic))),
    )
    keep_indices = np.flatnonzero(
        runs.crowded | (runs.source_ids != runs.ids) | (runs.shifts != 0)
    )
    yield [column[keep_indices] for column in (runs.ids, *runs)]


def _find_recurring_runs(
    texts: DataFrame, matcher: PassageMatcher, buckets: int
) -> DataFrame:
    """Return blocks of runs aligned with their signature's earliest run or, if periodic, their previous period."""
    blocks = texts.mapInArrow(
        lambda batches: pack(
            _key_runs_by_signature(batches, matcher), _run_dtypes(matcher), buckets
        ),
        BLOCK_DDL,
    )
    return repartition_by_bucket(blocks, buckets).mapInArrow(
        lambda batches: pack(
            _align_runs(batches, matcher), aligned_run_dtypes(matcher), buckets
        ),
        BLOCK_DDL,
    )


def _block_index(word_index: Column) -> Column:
    return F.floor(word_index / BLOCK_WORDS)


def _join_overlapping_segments(
    rows: DataFrame, first: Column, last: Column, segments: DataFrame, max_distance: int
) -> DataFrame:
    """Range-join rows to the stored ``segments`` that contain a passage starting in ``[first, last]``.

    ``last`` must be at most ``max_distance`` words after ``first``. The join key includes a word block index to avoid
    a cross product of rows and segments within a long document.
    """
    blocks = F.explode(
        F.sequence(
            _block_index(F.col("from_word") - max_distance),
            _block_index(F.col("to_word")),
        )
    )
    binned_segments = segments.withColumnRenamed("doc_id", "holder").withColumn(
        "near_block", blocks
    )
    is_same_block = (F.col("doc_id") == F.col("holder")) & (
        _block_index(first) == F.col("near_block")
    )
    join_condition = (
        is_same_block & (first <= F.col("to_word")) & (last >= F.col("from_word"))
    )
    return rows.join(
        binned_segments.hint(
            "broadcast" if is_broadcastable(segments) else "shuffle_hash"
        ),
        join_condition,
    )


def _extract_segment_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles of each text segment requested in the ``wanted`` column."""
    for batch in rebatch_by_text_size(batches):
        shingles, offsets = shingle_sequences(batch["text"], shingle_words)
        requests = batch["wanted"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        starts, sizes = (
            requests.field("stretch").field(name).to_numpy()
            for name in ("start", "size")
        )
        padding = np.maximum(-starts, starts + sizes - np.diff(offsets)[rows]).max(
            initial=0
        )
        shingles, padded_offsets = pad_shingles(shingles, offsets, padding)
        for batch_slice in slice_by_weight(sizes, _SHINGLES_PER_BATCH):
            values = shingles.take(
                concat_ranges(
                    padded_offsets[rows[batch_slice]] + starts[batch_slice],
                    sizes[batch_slice],
                )
            )
            yield pa.record_batch(
                [
                    requests[batch_slice],
                    to_binary_array(values, sizes_to_offsets(sizes[batch_slice])),
                ],
                ["request", "shingles"],
            )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, matcher: PassageMatcher, store: Store
) -> DataFrame:
    """Add target and source shingles to candidates, reading each text and extracting each shared segment once."""

    def build_segment(id_column: str, start: Column, margin: int) -> Column:
        size = F.col("last") - F.col("first") + matcher.width + 2 * margin
        return F.struct(
            F.col(id_column).alias("doc_id"),
            (start - margin).alias("start"),
            size.alias("size"),
        )

    target = build_segment("doc_id", F.col("first"), 0)
    source = build_segment("source_doc_id", F.col("first") + F.col("shift"), SLACK)
    candidate = F.struct("*", source.alias("source_stretch"))
    request_structs = [
        F.struct(segment.alias("stretch"), payload.alias("candidate"))
        for segment, payload in [(target, candidate), (source, F.lit(None))]
    ]
    requests = candidates.select(F.explode(F.array(*request_structs)).alias("request"))
    requests_by_doc = requests.groupBy(F.col("request.stretch.doc_id")).agg(
        F.collect_set("request").alias("wanted")
    )
    schema = f"request {requests.dtypes[0][1]}, shingles binary"
    extract_shingles = partial(
        _extract_segment_shingles, shingle_words=matcher.shingle_words
    )
    segment_shingles = store(
        texts.join(requests_by_doc.hint("shuffle_hash"), "doc_id").mapInArrow(
            extract_shingles, schema
        )
    )

    is_source = F.col("request.candidate").isNull()
    sources = (
        segment_shingles.filter(is_source)
        .select("request.stretch", "shingles")
        .toDF("source_stretch", "source_shingles")
    )
    return (
        segment_shingles.filter(~is_source)
        .select("request.candidate.*", "shingles")
        .join(sources, "source_stretch")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], matcher: PassageMatcher, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows holding either a matched range or a block of unmatched passages keyed by content hash."""

    def combine_results(result_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(result_batches)
        matched = rows.filter(rows["content"].is_null())
        unmatched = rows.filter(rows["content"].is_valid())
        keyed_columns = [
            unmatched[name].to_numpy()
            for name in ("content", "content", "doc_id", "first")
        ]
        blocks = pa.Table.from_batches(
            pack([keyed_columns], _CONTENT_DTYPES, buckets), BLOCK_SCHEMA
        )
        combined = pa.concat_tables(
            [matched.drop_columns("content").combine_chunks(), blocks],
            promote_options="default",
        )
        return combined.to_batches()

    buffer, buffered_rows = [], 0
    for results in matcher.verify(batches):
        buffer.append(results)
        buffered_rows += len(results)
        if buffered_rows >= _RESULTS_PER_BATCH:
            yield from combine_results(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from combine_results(buffer)


def _find_exact_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's exact duplicate passages, each aligned with its earliest occurrence, which is excluded."""
    content_hashes, ids, starts = unpack(batches, _CONTENT_DTYPES)
    rows, _, source_ids, source_starts = _group_duplicate_keys(
        content_hashes, ids, starts
    )
    ids, starts = ids[rows], starts[rows]
    columns = [
        ids,
        source_ids,
        source_starts - starts,
        starts,
        starts,
        np.ones(len(rows)),
    ]
    aligned = pa.record_batch(
        columns, [*_ALIGNMENT_KEYS, "first", "last", "similarity"]
    )
    yield aligned.filter((source_ids != ids) | (source_starts != starts))


def _resolve_matches(results: DataFrame, buckets: int) -> DataFrame:
    """Union the ranges that matched their sources with the exact duplicates among the unmatched passages."""
    exact_duplicates = repartition_by_bucket(
        results.select("bucket", "block").dropna(), buckets
    ).mapInArrow(_find_exact_duplicates, _MATCH_SCHEMA)
    return results.select(exact_duplicates.columns).dropna().union(exact_duplicates)


def _merge_aligned_ranges(matched_ranges: DataFrame, passage_words: int) -> DataFrame:
    """Merge overlapping or adjacent passages that have the same alignment."""
    # Ranges that start less than one passage apart overlap, so they can be merged before the shuffle.
    blocks = matched_ranges.groupBy(
        *_ALIGNMENT_KEYS, F.floor(F.col("first") / passage_words)
    ).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("similarity").alias("similarity"),
    )
    window_spec = Window.partitionBy(*_ALIGNMENT_KEYS).orderBy("first", "last")
    previous_max_end = (
        F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + passage_words
    )
    with_start_flag = blocks.withColumn(
        "opens", F.coalesce(F.col("first") > previous_max_end, F.lit(True)).cast("int")
    )
    passages = with_start_flag.withColumn(
        "passage", F.sum("opens").over(window_spec)
    ).groupBy(*_ALIGNMENT_KEYS, "passage")
    bounds = F.min("first").alias("start_word"), (F.max("last") + passage_words).alias(
        "end_word"
    )
    return passages.agg(*bounds, F.min("similarity").alias("similarity")).select(
        "doc_id",
        "source_doc_id",
        "start_word",
        "end_word",
        F.greatest(F.col("start_word") + F.col("shift"), F.lit(0)).alias(
            "source_start_word"
        ),
        "similarity",
    )


def _merge_document_ranges(matched_ranges: DataFrame, passage_words: int) -> DataFrame:
    """Merge each document's matched passages into maximal word ranges, regardless of source."""
    blocks = matched_ranges.groupBy(
        "doc_id", F.floor(F.col("first") / passage_words)
    ).agg(F.min("first").alias("first"), (F.max("last") + passage_words).alias("end"))
    window_spec = Window.partitionBy("doc_id").orderBy("first")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = blocks.withColumn(
        "opens", F.coalesce(F.col("first") > previous_max_end, F.lit(True)).cast("int")
    )
    segments = with_start_flag.withColumn(
        "stretch", F.sum("opens").over(window_spec)
    ).groupBy("doc_id", "stretch")
    return segments.agg(
        F.min("first").alias("start_word"), F.max("end").alias("end_word")
    ).drop("stretch")


def _find_unresolved_texts(
    matched_ranges: DataFrame,
    crowded: DataFrame,
    segments: DataFrame,
    texts: DataFrame,
    matcher: PassageMatcher,
    store: Store,
) -> DataFrame:
    """Return the texts that have hot ``runs`` with unresolved signatures, along with their matched ``extents``."""
    covered = store(_merge_document_ranges(matched_ranges, matcher.passage_words))
    first = F.col("first")
    last = F.col("first") + F.col("count") - 1
    candidate_runs = _join_overlapping_segments(
        crowded, first, last, segments.filter("is_repeat"), matcher.width
    )
    # A signature is resolved once every potential duplicate passage in its runs is covered by a match.
    start = F.greatest(first, "from_word")
    end = F.least(last, "to_word") + matcher.passage_words
    is_covered = (
        (F.col("doc_id") == F.col("owner"))
        & (start >= F.col("start_word"))
        & (end <= F.col("end_word"))
    )
    uncovered = candidate_runs.join(
        hint_build_side(covered).withColumnRenamed("doc_id", "owner"),
        is_covered,
        "left_anti",
    )
    unresolved_signatures = store(uncovered.select("signature").distinct())
    runs = crowded.join(
        hint_build_side(unresolved_signatures), "signature", "left_semi"
    ).groupBy("doc_id")
    runs_by_doc = runs.agg(
        F.collect_list(F.struct("signature", "anchor", "first", "count")).alias("runs")
    )
    extents = covered.groupBy("doc_id").agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("extents")
    )
    return texts.join(
        runs_by_doc.join(extents, "doc_id", "left").hint("shuffle_hash"), "doc_id"
    )


def _add_hot_run_matches(
    matched_ranges: DataFrame,
    unresolved_texts: DataFrame,
    matcher: PassageMatcher,
    buckets: int,
    store: Store,
) -> DataFrame:
    """Add passages of unresolved runs that match any earlier run and are not yet covered by ``matched_ranges``.

    The context shingles around runs are larger than the texts themselves, so signatures are processed in multiple
    passes, and only one pass needs disk space at a time.
    """
    n_shingles = (
        (unresolved_texts.agg(F.sum(F.size("runs"))).first()[0] or 0)
        * 2
        * (matcher.width + SLACK)
    )
    n_passes = n_shingles // (buckets * _SURROUNDING_SHINGLES_PER_TASK) + 1

    def run_pass(pass_index: int) -> DataFrame:
        runs = F.filter(
            "runs", lambda run: F.pmod(run["signature"], F.lit(n_passes)) == pass_index
        )
        schema = (
            "signature long, doc_id long, anchor int, open binary, surroundings binary"
        )
        contexts = unresolved_texts.withColumn("runs", runs).mapInArrow(
            partial(cut_surroundings, matcher=matcher), schema
        )
        sorted_contexts = contexts.repartition(
            buckets, "signature"
        ).sortWithinPartitions("signature", "doc_id", "anchor")
        return store(
            sorted_contexts.mapInArrow(
                partial(match_open_passages, matcher=matcher), _MATCH_SCHEMA
            )
        )

    hot_run_matches = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return matched_ranges.select(hot_run_matches.columns).union(hot_run_matches)


def find_repeated_passages(
    documents: DataFrame, matcher: PassageMatcher | None = None
) -> DataFrame:
    """Find near duplicates of text that appears earlier in the same document or in one with a smaller id.

    Each row is a zero-based word range ``[start_word, end_word)`` of ``doc_id`` that duplicates ``source_doc_id``
    starting at approximately ``source_start_word``. The range is a union of passages that each start and end with
    shared words and meet the matcher's threshold; ``similarity`` is the minimum across them. Rows for different
    sources may overlap. The result covers every exact duplicate of an earlier passage, and every passage that matches
    an earlier run with one of its signatures.

    Null texts and texts shorter than a passage produce no matches. Null and duplicate ids are handled as in
    ``deduplicate_documents``.
    """
    matcher = matcher or PassageMatcher()
    texts = deduplicate_documents(documents)
    buckets = bucket_count(texts)
    with workspace(documents.sparkSession) as store:
        segments = store(find_shared_segments(texts, matcher, buckets))
        runs = _find_recurring_runs(texts, matcher, buckets)
        candidates, hot_runs = find_candidates_and_hot_runs(
            runs, segments, matcher, buckets, store
        )
        with workspace(documents.sparkSession) as temp_store:
            shingled_candidates = _with_shingles(candidates, texts, matcher, temp_store)
            results = shingled_candidates.mapInArrow(
                partial(_verify_candidates, matcher=matcher, buckets=buckets),
                f"{_MATCH_SCHEMA}, {BLOCK_DDL}",
            )
            matched_ranges = store(_resolve_matches(temp_store(results), buckets))
        unresolved_texts = store(
            _find_unresolved_texts(
                matched_ranges, hot_runs, segments, texts, matcher, store
            )
        )
        matched_ranges = _add_hot_run_matches(
            matched_ranges, unresolved_texts, matcher, buckets, store
        )
        return materialize(_merge_aligned_ranges(matched_ranges, matcher.passage_words))


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``text`` with the given passages and their trailing whitespace removed."""
    extents = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start_word", "end_word")).alias("extents")
    )

    def build_removal_spans(words: Column) -> Column:
        def to_span(extent: Column) -> Column:
            start = words[extent["start_word"]]["start"]
            end = words[extent["end_word"] - 1]["end"]
            return span(start, end, F.lit("repeat"), F.lit(""))

        return F.transform(F.sort_array("extents"), to_span)

    text = F.col("text")
    cleaned_text = let(
        let(matches(text, r"\S++\s*+", "word"), build_removal_spans),
        lambda spans: replaced(text, spans),
    )
    joined = deduplicate_documents(documents).join(extents, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.when(F.col("extents").isNull(), text).otherwise(cleaned_text).alias("text"),
    )
