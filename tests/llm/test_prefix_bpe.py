"""Test the prefix BPE encoder using tiktoken as the reference implementation."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.prefix_bpe import (
    SPLIT_PATTERN,
    EditableEncoding,
    PrefixEncoder,
    Tokenizer,
    encode_documents,
    read_ranks,
)
from millrace.llm.queries import VOCABULARY_FILE
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_prose, table

EDGE_CASE_TEXT_STRATEGY = st.text("  \n\t'''srelvmtdab1é語😀.!\x1c\x85 　", max_size=30)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)))
def test_encoding_matches_tiktoken_and_round_trips(encoder, expected, text):
    assert encoder.encode(text) == expected(text)
    assert encoder.decode(encoder.encode(text)) == text.encode()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY))
def test_batched_texts_are_encoded_independently(encoder, expected, texts):
    encoded = encoder.encode_all(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [expected(text or "") for text in texts]
    assert encoder.decode_all(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encodes_concatenated_vocabulary(ranks, encoder, expected):
    text = b"".join(ranks).decode(errors="ignore")
    assert encoder.encode(text) == expected(text)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=8),
)
def test_handles_arbitrary_merge_rank_order(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    merge_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert list(map(PrefixEncoder(merge_ranks).encode, texts)) == list(
        map(make_tiktoken_encoder(merge_ranks), texts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 4), EDGE_CASE_TEXT_STRATEGY),
        max_size=5,
    ),
)
def test_incremental_edits_match_full_encoding(encoder, expected, text, edits):
    encoding = EditableEncoding(encoder, text)
    for offset, length, replacement in edits:
        start = min(offset, len(text))
        end = min(offset + length, len(text))
        encoding.replace(start, end, replacement[:3])
        text = text[:start] + replacement[:3] + text[end:]
        assert encoding.ids() == expected(text)


def test_appends_and_edits_encode_only_nearby_bytes(encoder, expected):
    encoding = EditableEncoding(encoder, f"{make_prose(1, 2000)} {'ab' * 5000}")
    assert encoding.append("abc") == 3
    assert encoding.replace(5000, 5003, "new words") < 40
    assert encoding.ids() == expected(encoding.text)


def test_documents_round_trip(spark, ranks, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_000,
        make_prose(1, 50_000),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    tokenizer = Tokenizer(spark, ranks)
    encoded_df = encode_documents(documents(spark, texts, doc_ids), tokenizer)
    actual = collect_rows(encoded_df)
    expected_tokens = [expected(text or "") for text in texts]
    assert actual == [
        (doc_id, tokens, len(tokens), (text or "").encode())
        for doc_id, tokens, text in zip(doc_ids, expected_tokens, texts, strict=True)
    ]
    round_trip_cols = {
        "token_ids": tokenizer.encode(F.col("decoded").cast("string")),
        "decoded": tokenizer.decode(encoded_df[1]),
    }
    assert collect_rows(encoded_df.withColumns(round_trip_cols)) == actual
    assert collect_rows(encode_documents(documents(spark, []), tokenizer)) == []


def test_encodes_each_revision(spark, ranks, expected):
    edits = [
        {"start": 4, "end": 7, "text": "dogs"},
        {"start": 8, "end": 8, "text": "'ll"},
    ]
    schema = "text string, edits array<struct<start int, end int, text string>>"
    df = table(spark, [("the cat", edits), (None, None)], schema)
    result_df = df.select(
        Tokenizer(spark, ranks).encode_revisions(F.col("text"), F.col("edits"))
    )
    assert collect_rows(result_df) == [
        ([],),
        ([expected("the dogs"), expected("the dogs'll")],),
    ]
