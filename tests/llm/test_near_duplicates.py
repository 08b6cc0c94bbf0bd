"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.arrays import lists_to_matrix
from millrace.llm.bbit_minhash import BBitMinHash
from millrace.llm.components import connected_components
from millrace.llm.near_duplicates import cluster_near_duplicates
from millrace.llm.shingles import shingle_sets
from millrace.storage import materialize
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    shingles,
    split,
    table,
    words,
)


def brute_force(texts, width=5):
    doc_shingles, components = [shingles(split(text), width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if doc_shingles[a] and 100 * len(doc_shingles[a] & doc_shingles[b]) >= 80 * len(
            doc_shingles[a] | doc_shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (
            doc_id,
            len(doc_shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in range(len(texts))
    ]


def test_shingle_sets_have_no_hash_collisions():
    similar_words = [
        "x" * 40 + "a",
        "x" * 40 + "b",
        "a" + "x" * 40,
        "abcdefgh",
        "abcdefgh\0",
        "a",
        "a\0",
        "É",
        "é",
        "A",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(similar_words),
        "a b a b a b a b",
        make_prose(1, 300),
    ]
    for width in (1, 4):
        hashes, offsets = shingle_sets(pa.array(texts), width)
        expected = [shingles(split(text), width) for text in texts]
        assert np.diff(offsets).tolist() == [
            len(shingle_set) for shingle_set in expected
        ]
        assert len(set(hashes)) == len(set().union(*expected))


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimate_is_corrected_for_chance_collisions(bits):
    minhash = BBitMinHash(shingle_words=1, bands=801, bits=bits)
    base = words(1, 300)
    texts = [" ".join(base), " ".join(base[:200] + words(2, 100)), make_prose(3, 300)]
    (sketches,) = minhash.sketch(
        [pa.record_batch({"doc_id": [0, 1, 2], "text": texts})]
    )
    packed = lists_to_matrix(sketches["signature"]).view(np.uint64)
    assert packed.shape[1] == -(-minhash.permutations * bits // 64)
    assert minhash.estimate(packed[[0, 0, 0]], packed) == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )


def test_clustering_is_transitive_and_uses_exact_threshold(spark):
    chain_words = words(1, 400)
    threshold_words = words(2, 103)
    long_doc_words = words(3, 60_000)
    texts = [
        " ".join(chain_words[start : start + 100])
        for start in random.Random(1).sample(range(0, 160, 8), 20)
    ]
    # The first text has 100 shingles. The second shares 80 (at the threshold) and the third 79 (just below it).
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:83]),
        " ".join(threshold_words[21:]),
    ]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 500, 1),
        " ".join(long_doc_words[:30_000] + words(4, 30_000)),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        "words two",
        "É x",
        "é x",
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), BBitMinHash(shingle_words=4)
    )
    assert collect_rows(clusters_df) == brute_force(texts, 4)


def test_skewed_buckets_do_not_drop_matches(spark):
    base = words(1, 120)
    boilerplate = make_prose(2, 100)
    texts = [replace_random_words(base, 1 + seed % 5, seed) for seed in range(1, 90)]
    texts += [
        replace_random_words(text.split(), 2, seed)
        for seed, text in enumerate(texts[:40], 200)
    ]
    texts += [f"{boilerplate} {make_prose(seed, 30)}" for seed in range(10, 50)] + [
        texts[5]
    ] * 80
    assert collect_rows(
        cluster_near_duplicates(documents(spark, texts), block_size=3)
    ) == brute_force(texts)


def test_ignores_null_ids_and_deduplicates_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "a b", "a a", "a b"], ids=[None, -7, -7, 2**40, 2**40]
    )
    assert collect_rows(cluster_near_duplicates(docs_df)) == [
        (-7, 1, -7, True),
        (2**40, 1, -7, False),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words(spark, texts):
    assert collect_rows(
        cluster_near_duplicates(documents(spark, texts))
    ) == brute_force(texts)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        table(spark, edges, "a long, b long"), materialize
    )
    assert dict(collect_rows(components_df)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(201, 300), 500], 200)
