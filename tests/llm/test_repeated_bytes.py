"""Test BWT merging against sorted suffixes, and repeated-byte removal against a brute-force reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import bwt
from millrace.llm.repeated_bytes import remove_repeated_bytes
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    words,
)


def brute_force(texts, length):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_duplicate[start : start + length] = True
            seen.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [{"start": start, "end": end} for start, end in spans],
                retained_bytes,
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_merge_sorts_suffixes_across_shards(strings, depth):
    shards = [
        np.array([*symbols, bwt.SEPARATOR], dtype=np.uint8) for symbols in strings
    ]
    suffix_arrays = [bwt.suffix_array(shard) for shard in shards]
    suffixes_by_shard = [
        [shard[start:].tobytes() for start in starts]
        for shard, starts in zip(shards, suffix_arrays, strict=True)
    ]
    assert all(suffixes == sorted(suffixes) for suffixes in suffixes_by_shard)

    merged = bwt.merge(list(map(bwt.transform, shards, suffix_arrays)), depth)
    prefixes = [
        suffix.split(b"\0")[0][:depth]
        for suffixes in suffixes_by_shard
        for suffix in suffixes
    ]
    assert merged.interleave.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    sorted_prefixes = sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_prefixes], sorted_prefixes, strict=False)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp


def test_removes_duplicates_across_and_within_documents(spark):
    long_doc = words(1, 40_000)
    passage = make_prose(2, 40).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        replace_random_words(long_doc, 900, 1),
        " ".join(long_doc),
    ]
    texts += [
        f"<{passage[:100]}>",
        f"({passage[:99]})",
        f"[{passage[:100]}]",
        passage[:100] * 2,
        passage[:100],
    ]
    # A substring split across adjacent documents, a match ending inside a multi-byte character, and overlapping matches.
    texts += [
        passage[120:170],
        passage[170:220],
        passage[120:220],
        "é" * 49 + "xé",
        "é" * 49 + "xè",
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "c" * 70_000,
        "de" * 51,
        make_prose(3, 8) * 3,
        f"{passage[:100]}-{passage[:100]}",
    ]
    assert collect_rows(remove_repeated_bytes(documents(spark, texts))) == brute_force(
        texts, 100
    )


@pytest.mark.parametrize("length", [12, 100])
def test_splitting_skewed_anchors_misses_no_duplicates(spark, length):
    rng = random.Random(length)
    line = make_prose(1, 13)
    texts = [
        line.join("".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(2))
        for _ in range(150)
    ]
    result = remove_repeated_bytes(documents(spark, texts), length, pieces_per_anchor=4)
    assert collect_rows(result) == brute_force(texts, length)


def test_ignores_null_ids_and_does_not_self_match_duplicate_ids(spark):
    text = make_prose(1, 50)
    result = remove_repeated_bytes(
        documents(spark, [text] * 4, ids=[None, -3, -3, 2**40])
    )
    assert collect_rows(result, "doc_id", "kept") == [(-3, text.encode()), (2**40, b"")]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus(spark, texts):
    assert collect_rows(remove_repeated_bytes(documents(spark, texts))) == brute_force(
        texts, 100
    )
