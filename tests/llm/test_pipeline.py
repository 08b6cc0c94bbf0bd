"""Test the pipeline on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_prose,
    table,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = [make_prose(seed, 30 + seed) for seed in range(60)]
JUNK_TEXTS = ["$$$ ".join(words(seed, seed - 70)) for seed in range(100, 130)]
BENCHMARK_ITEM = make_prose(200, 25)


def rows(texts):
    return [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts_to_drop = [
        CLEAN_TEXTS[3],
        replace_random_words(CLEAN_TEXTS[59].split(), 1, 1),
        f"{make_prose(201, 90)} {BENCHMARK_ITEM}",
    ]
    texts = [
        *CLEAN_TEXTS,
        *JUNK_TEXTS,
        *texts_to_drop,
        f"{make_prose(202, 80)} ann@mail.example",
    ]
    tables = {
        "documents": table(spark, rows(texts), DOCUMENT_SCHEMA),
        "labels": table(
            spark,
            [(doc_id, int(doc_id < 60)) for doc_id in range(90)],
            "doc_id long, quality int",
        ),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    result = collect_rows(corpus_pipeline.run(spark, corpus))
    assert [(row[0], row[3]) for row in result] == [
        *enumerate(CLEAN_TEXTS),
        (93, f"{make_prose(202, 80)} [EMAIL]"),
    ]
    assert all(
        len(token_ids) == token_count > 0 for _, token_ids, token_count, _ in result
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    edge_case_rows = rows([*EDGE_CASE_TEXTS, make_prose(300, 40_000), CLEAN_TEXTS[0]])
    docs_df = table(
        spark,
        [
            *edge_case_rows,
            edge_case_rows[-1],
            (None, CLEAN_TEXTS[1], None, None, None),
            (None,) * 5,
        ],
        DOCUMENT_SCHEMA,
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), corpus)
    assert {row[:2] for row in edge_case_rows[-2:]} <= set(
        collect_rows(result_df, "doc_id", "text")
    )
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    assert collect_rows(stage(spark, table(spark, [], DOCUMENT_SCHEMA), corpus)) == []
