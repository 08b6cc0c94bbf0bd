"""Test the corpus queries on sample data against the reference implementations from the operator tests."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.prefix_bpe import read_ranks
from tests.compare import recorded_writes, collect_rows
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_neighbours,
    test_prefix_bpe,
    test_repeated_bytes,
    test_repeated_passages,
    test_sanitisation,
    test_secret_ownership,
)


@pytest.fixture(scope="module")
def corpus(samples):
    return str(samples / "sf0.01")


def column(corpus, table_name, column_name):
    """Read a column's values, ordered by the table's zero-based IDs."""
    table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(corpus):
    return column(corpus, "documents", "text")


def digest(data):
    return sha256(data).hexdigest()


def test_nearest_embeddings(spark, corpus):
    vectors = np.array(column(corpus, "embeddings", "embedding"))
    result_df = queries.nearest_embeddings(spark, corpus)
    assert {query_id for (query_id,) in collect_rows(result_df, "query_id")} == set(
        range(0, len(vectors), 100)
    )
    assert test_neighbours.compute_recall(collect_rows(result_df), vectors) >= 0.9


def test_page_main_texts(spark, corpus):
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page in column(corpus, "pages", "html")
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert collect_rows(
        queries.page_main_texts(spark, corpus), "page_id", "text"
    ) == list(enumerate(expected))


def test_near_duplicate_documents(spark, corpus, texts):
    assert collect_rows(
        queries.near_duplicate_documents(spark, corpus)
    ) == test_near_duplicates.brute_force(texts, 4)


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data_spans, test_sanitisation),
        (queries.secret_findings, test_secret_ownership),
    ],
)
def test_span_summaries_match_reference_without_python_udfs(
    spark, corpus, texts, query, plain
):
    with recorded_writes() as plans:
        rows = query(spark, corpus).orderBy("doc_id").collect()
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    for row, spans in zip(rows, map(plain.brute_force, texts), strict=True):
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == digest(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in plain.PLAIN_PATTERNS
        )


def test_quality_scores_on_held_out_labels(spark, corpus, texts):
    scored_rows = collect_rows(queries.quality_scores(spark, corpus))
    assert [row[:2] for row in scored_rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in range(len(texts))
    ]
    assert all(predicted == (score >= 0.3) for *_, score, predicted in scored_rows)
    labels = zip(
        column(corpus, "labels", "doc_id"),
        column(corpus, "labels", "quality"),
        strict=True,
    )
    assert (
        np.mean(
            [
                scored_rows[doc_id][3] == label
                for doc_id, label in labels
                if scored_rows[doc_id][1]
            ]
        )
        >= 0.97
    )


def test_token_digests(spark, corpus, texts):
    encoded = map(
        test_prefix_bpe.make_tiktoken_encoder(read_ranks(queries.VOCABULARY_FILE)),
        texts,
    )
    expected = [
        (len(token_ids), digest(np.array(token_ids, "<u4"))) for token_ids in encoded
    ]
    actual = collect_rows(queries.token_digests(spark, corpus))
    assert actual == [
        (doc_id, *expected[doc_id], digest(text.encode()))
        for doc_id, text in enumerate(texts)
    ]


def test_benchmark_leaks(spark, corpus, texts):
    expected = test_decontamination.brute_force(
        texts, list(enumerate(column(corpus, "benchmark", "text")))
    )
    assert collect_rows(queries.benchmark_leaks(spark, corpus)) == expected != []


def test_passages_cover_all_exact_duplicates(spark, corpus, texts):
    passages = collect_rows(queries.repeated_passages(spark, corpus))
    test_repeated_passages.assert_passages_match_sources(passages, texts)
    assert test_repeated_passages.find_exact_duplicate_words(
        texts
    ) < test_repeated_passages.get_covered_words(passages)


def test_repeated_byte_counts(spark, corpus, texts):
    reference_rows = test_repeated_bytes.brute_force(texts, 100)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, size, spans, deduped in reference_rows
    ]
    assert collect_rows(queries.repeated_byte_counts(spark, corpus)) == expected
