"""Test compact windows and repeated-passage detection against brute-force references."""

import cProfile
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace import storage
from millrace.llm import arrays, crowded_runs, repeated_passages
from millrace.llm.arrays import mix64, sizes_to_offsets
from millrace.llm.buckets import pack, unpack
from millrace.llm.compact_windows import SLACK, PassageMatcher, TokenTrees
from millrace.llm.repeated_passages import find_repeated_passages, remove_passages
from millrace.llm.shared_stretches import find_shared_segments
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    shingles,
    split,
    words,
)


def find_exact_duplicate_words(texts):
    seen, duplicates = set(), set()
    for doc_id, tokens in enumerate(map(split, texts)):
        for start in range(len(tokens) - 49):
            if (passage := b" ".join(tokens[start : start + 50])) in seen:
                duplicates.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
            seen.add(passage)
    return duplicates


def get_covered_words(passages):
    return {
        (doc_id, position)
        for doc_id, _, start, end, *_ in passages
        for position in range(start, end)
    }


def assert_passages_match_sources(passages, texts):
    tokenised = list(map(split, texts))
    for doc_id, source_id, start, _, source_start, similarity in passages:
        assert (source_id, source_start) < (doc_id, start)
        passage_shingles = shingles(tokenised[doc_id][start:][:50], 5)
        source_shingles = shingles(tokenised[source_id][source_start:][:50], 5)
        assert similarity >= 0.8
        assert (
            source_start == 0
            or len(passage_shingles & source_shingles)
            / len(passage_shingles | source_shingles)
            >= similarity
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(texts, width):
    tokens = mix64(np.array(sum(texts, []), dtype=np.uint64))
    offsets = sizes_to_offsets([len(text) for text in texts])
    hashes = [(token >> 32) * 12345 % 2**32 for token in tokens.tolist()]

    def build_nodes(start, end):
        if end - start < width:
            return []
        centre = min(range(start, end), key=hashes.__getitem__)
        return [
            *build_nodes(start, centre),
            (start, centre, end),
            *build_nodes(centre + 1, end),
        ]

    expected = [
        node
        for start, end in zip(offsets, offsets[1:], strict=False)
        for node in build_nodes(start, end)
    ]
    assert (
        list(zip(*TokenTrees(tokens, offsets).windows(12345, width), strict=True))
        == expected
    )


def test_deep_tree_is_not_built_level_by_level():
    size = 3000
    trees = TokenTrees(np.arange(size, dtype=np.uint64) << 32, sizes_to_offsets([size]))
    with cProfile.Profile() as profile:
        windows = trees.windows(1, 46)
    assert list(zip(*windows, strict=True)) == [
        (centre, centre, size) for centre in range(size - 45)
    ]
    assert sum(entry.callcount for entry in profile.getstats()) < size / 10


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_hashes_sort_stably_even_when_only_low_bits_differ(hashes):
    sorted_hashes, indices = arrays.sort_hashes(np.array(hashes, dtype=np.int64))
    assert list(zip(sorted_hashes, indices, strict=True)) == sorted(
        (value, index) for index, value in enumerate(hashes)
    )


def test_duplicate_sources_are_compared_once_without_masking_later_sources():
    matcher, num_copies = PassageMatcher(), 200
    context_size = 2 * (matcher.width + SLACK) - 1
    contexts = np.tile(np.arange(1, context_size + 1), (num_copies + 3, 1))
    contexts[:num_copies, SLACK + 5 : SLACK + 20] += context_size
    is_open = np.zeros((len(contexts), matcher.width), dtype=bool)
    is_open[-2:, 0] = True
    runs = [
        {
            "signature": 7,
            "doc_id": doc_id,
            "anchor": 100,
            "open": flags.tobytes(),
            "surroundings": context.tobytes(),
        }
        for doc_id, (flags, context) in enumerate(zip(is_open, contexts, strict=True))
    ]
    groups_cls = crowded_runs._SignatureGroups
    with mock.patch.object(
        groups_cls, "_similarities", autospec=True, side_effect=groups_cls._similarities
    ) as similarities_spy:
        matches = pa.Table.from_batches(
            crowded_runs.match_open_passages(
                [pa.RecordBatch.from_pylist(runs)], matcher
            )
        )
    assert [tuple(row.values()) for row in matches.to_pylist()] == [
        (num_copies + n, num_copies, 0, 55, 55, 1.0) for n in (1, 2)
    ]
    assert sum(len(call.args[1]) for call in similarities_spy.call_args_list) < 10


def test_finds_and_removes_repeated_passages(spark):
    shared_passage = make_prose(1, 50)
    short_passage = make_prose(2, 49)
    texts = [
        f"{make_prose(3, 30)} {shared_passage} {make_prose(4, 10)} {short_passage}",
        f"{short_passage} {make_prose(5, 21)}\n{shared_passage.upper().replace('É', 'é')}  {make_prose(6, 40)}",
        make_prose(7, 300),
        shared_passage,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    passages_df = find_repeated_passages(docs_df)
    assert collect_rows(passages_df) == [
        (1, 0, 70, 120, 30, 1.0),
        (3, 0, 0, 50, 30, 1.0),
    ]
    texts[1], texts[3] = f"{short_passage} {make_prose(5, 21)}\n{make_prose(6, 40)}", ""
    assert collect_rows(remove_passages(docs_df, passages_df)) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_finds_passages_with_one_word_substituted_inserted_or_deleted(spark):
    texts = []
    for seed in range(1, 61):
        original = words(seed, 80)
        edited = (
            original[:40]
            + [["other"], [original[40], "more"], []][seed % 3]
            + original[41:]
        )
        texts += map(
            " ".join,
            [
                words(seed + 100, 20) + original,
                words(seed + 200, 35) + edited + words(seed + 300, 9),
            ],
        )
    passages = collect_rows(find_repeated_passages(documents(spark, texts)))
    assert_passages_match_sources(passages, texts)
    assert not find_exact_duplicate_words(texts)
    assert {row[:2] for row in passages} == {
        (source_id + 1, source_id) for source_id in range(0, 120, 2)
    }


def test_finds_all_exact_duplicates_despite_false_candidates_periodic_text_and_skew(
    spark,
):
    long_doc = words(1, 30_000)
    frequent_passage = make_prose(2, 60)
    texts = [
        " ".join(long_doc),
        replace_random_words(long_doc, 400, 1),
        "loop " * 3000,
        "a b c " * 200,
        "loop " * 60,
        f"{make_prose(3, 70)} " * 3,
    ]
    texts += [f"{make_prose(seed, 10)} {frequent_passage}" for seed in range(10, 110)]
    for seed in range(200, 260):
        # The first text often shares all of the passage's MinHash values but overlaps it too little to match.
        passage = words(seed, 50)
        texts += [
            " ".join(passage[:46] + words(seed + 100, 20)),
            " ".join(passage),
            " ".join(words(seed + 200, 7) + passage),
        ]
    passages = collect_rows(find_repeated_passages(documents(spark, texts)))
    assert_passages_match_sources(passages, texts)
    assert find_exact_duplicate_words(texts) <= get_covered_words(passages)
    assert sum(6 <= row[0] < 106 for row in passages) == 99


def find_near_duplicate_words(texts):
    """Return word positions in passages similar to an earlier one with the same first and last shingle."""
    seen, duplicates = {}, set()
    for doc_id, tokens in enumerate(map(split, texts)):
        for start in range(len(tokens) - 49):
            passage = tokens[start : start + 50]
            passage_shingles, candidates = shingles(passage, 5), seen.setdefault(
                (*passage[:5], *passage[-5:]), []
            )
            if any(
                len(passage_shingles & candidate) / len(passage_shingles | candidate)
                >= 0.8
                for candidate in candidates
            ):
                duplicates.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
            candidates.append(passage_shingles)
    return duplicates


def replace_word(tokens, position, word):
    return [*tokens[:position], word, *tokens[position + 1 :]]


def test_finds_all_near_duplicates_despite_shared_lines_and_chained_edits(spark):
    line = words(1, 43)
    texts = [words(seed, 20) + line + words(seed + 100, 20) for seed in range(100, 140)]
    for seed in range(300, 340):
        original = line + words(seed, 12)
        texts += [original, replace_word(original, 20, f"other{seed}")]
    for seed in range(400, 440):
        texts.append(words(seed, 56))
        for position in (12, 20, 28, 36):
            texts.append(replace_word(texts[-1], position, "other"))
    texts = list(map(" ".join, texts))
    passages = collect_rows(find_repeated_passages(documents(spark, texts)))
    assert_passages_match_sources(passages, texts)
    assert get_covered_words(passages) == find_near_duplicate_words(texts)
    assert len({row[0] for row in passages}) == 200


def test_finds_isolated_passages_just_above_similarity_threshold(spark):
    originals = [words(seed, 50) for seed in range(1, 2001)]
    texts = [
        " ".join(tokens)
        for original in originals
        for tokens in (original, replace_word(original, 25, "other"))
    ]
    passages = collect_rows(find_repeated_passages(documents(spark, texts)))
    assert_passages_match_sources(passages, texts)
    assert len({row[0] for row in passages}) >= 0.998 * len(originals)


def test_passages_that_cannot_match_are_not_materialised(spark):
    line = make_prose(1, 25)
    texts = [
        f"{make_prose(seed, 100)} {line} {make_prose(seed + 100, 100)}"
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(word for word in words(seed, 6) for _ in range(40))
        for seed in range(300, 320)
    ]
    docs_df = documents(spark, [*texts, make_prose(2, 50), make_prose(2, 50)])
    original_stored = storage._stored
    row_counts = []

    def store_and_count(*args):
        df = original_stored(*args)
        row_counts.append(df.count())
        return df

    with mock.patch.object(storage, "_stored", store_and_count):
        assert collect_rows(find_repeated_passages(docs_df)) == [
            (81, 80, 0, 50, 0, 1.0)
        ]
    # One table holds the runs with a repeated signature. No other should grow with the number of duplicate-free texts.
    assert sum(row_counts) - max(row_counts) < len(texts)


def test_long_duplicate_is_materialised_as_ranges_not_individual_runs(spark):
    # Two nearby edits push some passages below the threshold; those must not be stored individually either.
    original = words(1, 4000)
    edited = [
        f"other{position}" if position % 400 in (200, 210) else word
        for position, word in enumerate(original)
    ]
    texts = [" ".join(original), " ".join(edited)]
    original_stored = storage._stored
    row_counts = []

    def store_and_count(*args):
        df = original_stored(*args)
        row_counts.append(df.count())
        return df

    with mock.patch.object(storage, "_stored", store_and_count):
        passages = collect_rows(find_repeated_passages(documents(spark, texts)))
    assert_passages_match_sources(passages, texts)
    assert get_covered_words(passages) == find_near_duplicate_words(texts)
    assert max(row_counts) < 200


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=3), st.integers(1, 15)),
        min_size=1,
        max_size=8,
    )
)
def test_run_is_periodic_only_if_all_words_repeat_previous_run(pattern_counts):
    tokens = "".join(pattern * count for pattern, count in pattern_counts)
    matcher = PassageMatcher(passage_words=8, shingle_words=2)
    for batch in matcher.runs(
        [pa.record_batch({"doc_id": [0], "text": [" ".join(tokens)]})]
    ):
        runs = batch.to_pylist()
        for prev_run, run in zip(runs, runs[1:], strict=False):
            step = run["anchor"] - prev_run["anchor"]
            start = run["first"]
            end = run["first"] + run["count"] + 7
            is_continuation = (
                run["signature"] == prev_run["signature"] and step <= prev_run["count"]
            )
            assert run["period"] == step * (
                is_continuation
                and tokens[start:end] == tokens[start - step : end - step]
            )


def test_shared_segments_cover_both_sides_of_every_match(spark):
    rng = np.random.default_rng(1)
    matcher = PassageMatcher(passage_words=20, shingle_words=3)
    texts = [
        list(np.repeat(rng.choice(words(1, 7), 6), rng.integers(4, 14, 6)))
        for _ in range(25)
    ]
    texts += [words(2, 40), words(3, 5) + words(2, 40)[3:], words(4, 60)]
    segments = collect_rows(
        find_shared_segments(documents(spark, list(map(" ".join, texts))), matcher, 3)
    )
    covered = {
        (doc_id, start, is_repeat)
        for doc_id, first, last, is_repeat in segments
        for start in range(first, last + 1)
    }
    seen, expected = {}, set()
    for doc_id, tokens in enumerate(texts):
        for start in range(len(tokens) - 19):
            passage = tokens[start : start + 20]
            passage_shingles = shingles(passage, 3)
            candidates = seen.setdefault((*passage[:3], *passage[-3:]), [])
            for source_id, source_start, source_shingles in candidates:
                is_eligible = (
                    source_id != doc_id
                    or source_start + 20 <= start
                    or tokens[source_start : source_start + 20] == passage
                )
                if (
                    is_eligible
                    and len(passage_shingles & source_shingles)
                    / len(passage_shingles | source_shingles)
                    >= 0.8
                ):
                    expected |= {
                        (doc_id, start, True),
                        (source_id, source_start, False),
                    }
            candidates.append((doc_id, start, passage_shingles))
    assert len(expected) > 100 and expected <= covered
    assert not any(doc_id == len(texts) - 1 for doc_id, *_ in covered)


def test_finds_all_near_duplicates_when_signatures_are_batched(spark, monkeypatch):
    texts = []
    for seed in range(400, 420):
        texts.append(words(seed, 56))
        for position in (12, 20, 28, 36):
            texts.append(replace_word(texts[-1], position, "other"))
    texts = list(map(" ".join, texts))
    monkeypatch.setattr(repeated_passages, "bucket_count", lambda _: 2)
    monkeypatch.setattr(repeated_passages, "_SURROUNDING_SHINGLES_PER_TASK", 10_000)
    assert get_covered_words(
        collect_rows(find_repeated_passages(documents(spark, texts)))
    ) == find_near_duplicate_words(texts)


def test_pack_round_trips_rows_and_colocates_equal_keys():
    keys = np.arange(-500, 500) // 7 * 2**40
    dtypes = (np.int64, np.int32, np.bool_)
    columns = [keys, np.arange(-500, 500), keys > 0]
    (blocks,) = pack([[keys, *columns]], dtypes, 300)
    buckets = [
        unpack([blocks[index : index + 1]], dtypes) for index in range(len(blocks))
    ]
    assert sorted(
        row for bucket in buckets for row in zip(*bucket, strict=True)
    ) == list(zip(*columns, strict=True))
    assert sum(len(set(bucket[0])) for bucket in buckets) == len(set(keys))


def test_pack_uses_smallest_integer_width():
    keys = np.zeros(100, dtype=np.int64)
    columns = [np.arange(100) * factor for factor in (0, 1, 300, -1)]
    blocks = pa.concat_batches(
        [block for column in columns for block in pack([[keys, column]], [np.int64], 1)]
    )
    assert [len(block) // 100 for block in blocks["block"].to_pylist()] == [1, 1, 2, 8]
    assert sorted(unpack([blocks], [np.int64])[0]) == sorted(np.concatenate(columns))


def test_ignores_null_ids_and_does_not_self_match_duplicate_ids(spark):
    docs_df = documents(spark, [make_prose(1, 60)] * 4, ids=[None, -3, -3, 2**40])
    assert collect_rows(find_repeated_passages(docs_df)) == [(2**40, -3, 0, 60, 0, 1.0)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus(spark, texts):
    assert collect_rows(find_repeated_passages(documents(spark, texts))) == []
