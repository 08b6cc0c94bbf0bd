"""Test PII detection against reference regexes and disclosure risk against manual counts. All data is synthetic."""

import random
import re
from math import log

import pytest

from millrace import storage
from millrace.llm.sanitisation import (
    PATTERN_KINDS,
    disclosure_risks,
    named_entity_detector,
    sanitise,
)
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, documents


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PLAIN_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pattern_spans(result):
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in PATTERN_KINDS
        ]
        for _, spans in collect_rows(result, "doc_id", "spans")
    ]


def test_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "😀",
        "1",
        "00",
        "255",
        "256",
        "1.2.3.4",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) ", "010-0199", "\n"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=12)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.99999999999999999999999",
        "300.1.2.3.4",
        "+1.2.3.4 555 0100@x.example",
    ]
    result = sanitise(documents(spark, texts))
    assert collect_pattern_spans(result) == list(map(brute_force, texts))
    assert_no_python_udfs(result)


def test_overlapping_spans_get_a_single_replacement(spark):
    texts = [
        "é😀 1.2.3.4@x.example, 4111-1111-1111-1111.",
        "+1 555 010 0199",
        "a@b.example+1 555 010 0199",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        "é😀 [EMAIL], [CARD].",
        "[PHONE]",
        "[EMAIL][PHONE]",
        "",
        *EDGE_CASE_TEXTS[1:],
    ]
    assert collect_rows(sanitise(documents(spark, texts)), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_long_runs_and_many_spans_take_linear_time(spark):
    texts = [
        "a" * 500_000 + " b@c.example",
        "1" * 500_000,
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
    ]
    texts += ["é 1.2.3.4," * 30_000]
    expected = [
        "a" * 500_000 + " [EMAIL]",
        texts[1],
        texts[2],
        "[EMAIL]",
        "é [IP]," * 30_000,
    ]
    assert collect_rows(sanitise(documents(spark, texts)), "doc_id", "text") == list(
        enumerate(expected)
    )


IDENTIFYING_TEXTS = [
    "the Quillon of Zyx Lantern: ann@clinic.example",
    "Ann@Clinic.example is the quillon at zyx, lantern",
    "ask the QUILLON, zyx lantern ann@clinic.example",
    "the lantern is quiet",
    *["hapax and bob@home.example"] * 3,
    *(f"the quick number {i}" for i in range(33)),
]


def test_disclosure_risk_is_mutual_information_over_information_content(spark):
    risks = dict(collect_rows(disclosure_risks(documents(spark, IDENTIFYING_TEXTS))))
    doc_frequencies = {
        "quillon": 3,
        "zyx": 3,
        "lantern": 4,
        "example": 6,
        "the": 37,
        "qui*": 37,
    }
    for concept, count in doc_frequencies.items():
        assert risks[concept] == pytest.approx(
            log((3 / 40) / (3 / 40 * count / 40)) / -log(3 / 40)
        )
    assert risks["hapax"] == pytest.approx(
        log((3 + 0.5 * 3 / 40) / 3.5 / (3 / 40)) / -log(3 / 40)
    )


@pytest.mark.parametrize("broadcast_bytes", [storage.BROADCAST_FILE_BYTES, 0])
def test_quasi_identifiers_are_generalised_or_redacted_in_all_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(storage, "BROADCAST_FILE_BYTES", broadcast_bytes)
    texts = [
        text
        for _, text in collect_rows(
            sanitise(documents(spark, IDENTIFYING_TEXTS), threshold=0.85),
            "doc_id",
            "text",
        )
    ]
    assert texts[0] == "the qui* [REDACTED] [REDACTED] [REDACTED]: [EMAIL]"
    assert texts[3:] == [
        "the [REDACTED] is quiet",
        *["[REDACTED] [REDACTED] [EMAIL]"] * 3,
        *IDENTIFYING_TEXTS[7:],
    ]


def test_sanitises_terms_cooccurring_with_rare_entities(spark):
    texts = [
        "ask Quillon at ann@clinic.example",
        "ask Zyx at bob@home.example",
        "Zyx at bob@home.example",
    ]
    texts += ["ask Vorbeck at cy@work.example"] * 1000 + ["ask Vorbeck"]
    texts += [f"ask at quiet {i}" for i in range(4000)]
    expected = [
        "ask qui* at [EMAIL]",
        "ask [REDACTED] at [EMAIL]",
        "[REDACTED] at [EMAIL]",
    ]
    expected += ["ask [REDACTED] at [EMAIL]"] * 1000 + texts[1003:]
    result = sanitise(documents(spark, texts))
    assert collect_rows(result, "doc_id", "text") == list(enumerate(expected))
    assert [span["kind"] for span in result.filter("doc_id = 0").first()["spans"]] == [
        "generalised",
        "email",
    ]


def test_redacts_protected_named_entities(spark):
    texts = [f"{name} has Blue Fever, takes zolvex" for name in ("al", "bo", "cy")] + [
        "di takes zolvex"
    ]
    texts += [f"{i} has blue feverfew, takes zolo" for i in range(40)]
    result = sanitise(
        documents(spark, texts),
        protected=[named_entity_detector("illness", "blue fever")],
        threshold=0.85,
    )
    expected = ["[REDACTED] has [ILLNESS], takes zol*"] * 3 + [
        "di takes zol*",
        *texts[4:],
    ]
    assert collect_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    texts = ["x a@b.example", "y a@b.example", "y a@b.example", "z a@b.example"]
    result = sanitise(documents(spark, texts, ids=[None, 1, 1, 1]), "count")
    expected = [
        (None, "x [EMAIL]"),
        (1, "y [EMAIL]"),
        (1, "y [EMAIL]"),
        (1, "z [EMAIL]"),
    ]
    assert collect_rows(result, "doc_id", "text", "count") == [
        (*row, "extra") for row in expected
    ]


def test_empty_table(spark):
    assert collect_rows(sanitise(documents(spark, []))) == []
