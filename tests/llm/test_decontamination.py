"""Test containment search against a brute-force comparison of all benchmark items and documents."""

import random

import pytest
import regex

from millrace import storage
from millrace.llm.decontamination import find_leaks
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    shingles,
    table,
    with_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


def brute_force(texts, items):
    leaks = []
    for doc_id, text in enumerate(texts):
        tokens = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        doc_shingles = set().union(*(shingles(tokens, width) for width in range(1, 6)))
        for item_id, item in items:
            item_shingles = shingles(
                regex.findall(r"[\p{L}\p{N}]+", (item or "").lower()), 5
            )
            if item_shingles and 100 * (
                overlap := len(item_shingles & doc_shingles)
            ) >= 80 * len(item_shingles):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return leaks


@pytest.mark.parametrize("broadcast_bytes", [storage.BROADCAST_FILE_BYTES, 0])
def test_finds_items_of_any_length_using_exact_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(storage, "BROADCAST_FILE_BYTES", broadcast_bytes)
    rng = random.Random(1)
    item_tokens = [
        words(size, size) for size in (2, 4, 5, 6, 9, 14, 19, 20, 35, 54, 104, 400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_prose(1000, 50_000)} {' '.join(item_tokens[5])}",
        ", ".join(item_tokens[7]).upper(),
    ]
    for seed, tokens in enumerate(item_tokens * 8, 2000):
        prefix = " ".join(
            tokens[: 4 + round((len(tokens) - 4) * rng.uniform(0.7, 0.9))]
        )
        texts += [
            prefix,
            f"{make_prose(seed, 200)} {replace_random_words(tokens, rng.randint(0, len(tokens) // 15), seed)} {prefix}",
        ]
    items = list(
        enumerate(
            [*map(" ".join, item_tokens), " ".join(item_tokens[6]), None, "", "?!"]
        )
    )
    expected = brute_force(texts, items)
    assert len(texts) / 2 < len(expected) < len(texts)
    assert (
        collect_rows(find_leaks(documents(spark, texts), benchmark(spark, items)))
        == expected
    )


def test_ignores_null_ids_and_deduplicates_ids(spark):
    item = make_prose(1, 20)
    docs_df = documents(spark, [item] * 3, ids=[None, 4, 4])
    items_df = benchmark(spark, [(None, item), (9, item), (9, item)])
    assert collect_rows(find_leaks(docs_df, items_df)) == [(4, 9, 16, 16, 1.0)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "some item")]), (["some text"], [])]
)
def test_empty_tables_have_no_leaks(spark, texts, items):
    assert (
        collect_rows(find_leaks(documents(spark, texts), benchmark(spark, items))) == []
    )
