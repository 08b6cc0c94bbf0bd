"""Test secret detection against reference regexes, and ownership-based verdicts. All credentials are fake."""

import random
import re

from millrace.llm.secret_ownership import KNOWN_KINDS, scan_secrets
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, documents, table

PLAIN_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_scan_results(spark, rows, **options):
    docs_df = table(
        spark, rows, "doc_id long, user string, project string, text string"
    )
    result = collect_rows(
        scan_secrets(docs_df, owner="user", repository="project", **options)
    )
    return [
        [
            (
                secret["kind"],
                secret["verdict"],
                secret["n_owners"],
                secret["n_repositories"],
            )
            for secret in secrets
        ]
        for _, secrets in result
    ]


def test_known_secret_formats_match_reference_regexes(spark):
    fragments = ["Token", "api_key", "PASSWD", "ſecret", "=", ": ", '"', " ", "😀"]
    fragments += ["AKIA", "Q7Z2K9", "0a1b2c3d4e5f6a7b", "x"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=14)) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token =12345678",
        "token=........",
        "f" * 31,
        "f" * 300_000,
        f"é {'ab' * 16}" * 10_000,
    ]
    result = scan_secrets(documents(spark, texts), owner="count", repository="doc_id")
    spans_by_doc = [
        [(secret["kind"], secret["start"], secret["end"]) for secret in secrets]
        for _, secrets in collect_rows(result)
    ]
    known_spans = [
        [span for span in spans if span[0] in KNOWN_KINDS] for spans in spans_by_doc
    ]
    assert known_spans == list(map(brute_force, texts))
    assert_no_python_udfs(result)


def test_verdict_depends_on_owner_count_not_occurrence_count(spark):
    copied = "token = 'k3Jx9Qw7Lp2z'"
    private = "secret: Vb8nM4tR6yHs"
    forked = "passwd=Zq5Wd1Xc7Fg3"
    rows = [(i, f"user{i}", "tutorial", copied) for i in range(3)]
    rows += [
        (10 + i, "ann", f"project{i % 5}", private + "." * (i % 2)) for i in range(20)
    ]
    rows += [(40, "ann", "app", forked), (41, "bob", "app", forked)]
    rows += [
        (50, "ann", "app", "password=your_password_here"),
        (51, "ann", "app", "password=abababababab"),
    ]
    assert collect_scan_results(spark, rows) == [
        *[[("assign", "example", 3, 3)]] * 3,
        *[[("assign", "live", 1, 5)]] * 20,
        *[[("assign", "shared", 2, 2)]] * 2,
        *[[("assign", "placeholder", 1, 1)]] * 2,
    ]
    assert (
        collect_scan_results(spark, rows[22:24], example_repositories=1)
        == [[("assign", "live", 1, 1)]] * 2
    )
    assert (
        collect_scan_results(spark, rows[23:25], example_repositories=2)
        == [[("assign", "example", 2, 2)]] * 2
    )


def test_opaque_tokens_are_reported_only_when_live(spark):
    private_token = "Mq7Lx2Vz9Kd4Rb8Tn3Wc6Yh1Pf"
    shared_token = "Hj5Gs8Nw2Qe7Ua4Zi9Xo3Cl6Bt"
    rows = [(1, "ann", "app", f"{private_token} {shared_token} glpat-x7k2m9q4w8e1r5t3")]
    rows += [(2, "bob", "app", shared_token), (3, "cy", "app", shared_token)]
    assert collect_scan_results(spark, rows) == [
        [("opaque", "live", 1, 1), ("issued", "live", 1, 1)],
        [],
        [],
    ]


def test_issued_tokens_are_reported_regardless_of_verdict(spark):
    # These tokens are fake test values.
    forked = "glpat-x7k2m9q4w8e1r5t3"
    copied = "sk_live_b4n8v2c6z1l5j9h3"
    placeholder = "ghp_" + "x" * 20
    texts = [forked] * 2 + [copied] * 3 + [placeholder]
    assert collect_scan_results(
        spark, [(i, f"user{i}", "app", text) for i, text in enumerate(texts)]
    ) == [
        *[[("issued", "shared", 2, 2)]] * 2,
        *[[("issued", "example", 3, 3)]] * 3,
        [("issued", "placeholder", 1, 1)],
    ]


def test_null_owners_count_as_one_and_duplicate_rows_do_not_inflate_counts(spark):
    text = "token=k3Jx9Qw7Lp2z"
    rows = [
        (None, None, None, text),
        (1, None, None, text),
        (1, None, None, text),
        (1, "ann", "app", None),
    ]
    live = [("assign", "live", 1, 1)]
    assert collect_scan_results(spark, rows) == [live, [], live, live]
    assert collect_scan_results(spark, []) == []
