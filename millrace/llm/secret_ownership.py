"""Scan for secrets, using ownership to distinguish copied examples from live credentials.

A tutorial key appears under many owners. A real key is limited to the owner it was issued to, however many of their
repositories contain it. Candidates are hashed, distinct repositories and owners are counted per hash across the
corpus, and each occurrence is classified. Secrets are never shuffled, stored or returned in plaintext.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import text_or_empty
from millrace.llm.spans import Detector, detect, sort_spans, let
from millrace.operators.joins import lookup_join
from millrace.storage import hint_build_side, materialize, workspace

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
# Provider-specific token prefixes.
_TOKEN_PREFIX_PATTERN = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|ASIA|npm_|hf_|eyJ"
)
# Substrings that identify a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|0{8}|12345678"


def _extract_assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)


def _has_mixed_case_and_digits(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


# Patterns whose matches are always reported.
KNOWN_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(_extract_assigned_value(match)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}+"),
    Detector("hex", "[0-9a-f]{32,}+"),
)
# Provider-prefixed tokens are always reported. Opaque tokens are prone to false positives, so only ``live`` ones are.
HEURISTIC_DETECTORS = (
    Detector(
        "issued",
        rf"(?<![A-Za-z0-9])(?:{_TOKEN_PREFIX_PATTERN})[A-Za-z0-9_-]{{16,}}+(?:\.[A-Za-z0-9_-]{{16,}}+)*+",
    ),
    Detector("opaque", "[A-Za-z0-9+/_-]{24,}+={0,2}", _has_mixed_case_and_digits),
)
KNOWN_KINDS = tuple(detector.kind for detector in KNOWN_DETECTORS)
_KINDS = (*KNOWN_KINDS, *(detector.kind for detector in HEURISTIC_DETECTORS))


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of the value's character distribution, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        return let(
            1 - F.length(F.replace(value, character)) / F.length(value),
            lambda p: acc - p * F.log2(p),
        )

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _find_candidate_secrets(df: DataFrame, min_entropy: float) -> DataFrame:
    """Return every detector match with the hash of its secret and whether the secret looks randomly generated."""
    candidates = df.select(
        "row_key",
        "owner",
        "repository",
        F.inline(detect(F.col("text"), KNOWN_DETECTORS + HEURISTIC_DETECTORS)),
    )
    # Strip trailing full stops so that an unquoted value at the end of a sentence gets the same hash.
    assigned_value = F.rtrim(_extract_assigned_value(F.col("value")), F.lit("."))
    candidates = candidates.withColumn(
        "value",
        F.when(F.col("kind") == "assign", assigned_value).otherwise(F.col("value")),
    )
    secret = F.col("value")
    looks_random = F.when(
        (secret == "") | secret.rlike(_PLACEHOLDER_PATTERN), False
    ).otherwise(_entropy(secret) >= min_entropy)
    return candidates.withColumns(
        {"secret_sha256": F.sha2(secret, 256), "looks_random": looks_random}
    ).drop("value")


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, aggregating in stages to limit skew from common secrets."""
    ownership = candidates.select("secret_sha256", "owner", "repository").distinct()
    by_owner = ownership.groupBy("secret_sha256", "owner").count()
    return by_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def scan_secrets(
    documents: DataFrame,
    *,
    owner: str,
    repository: str,
    example_owners: int = 3,
    example_repositories: int = 100,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return ``doc_id`` and its ``findings``, sorted by start offset, for every row of ``documents``.

    ``owner`` and ``repository`` are column names, which together identify a repository. A finding has ``kind``,
    ``start`` and ``end`` (code points, end exclusive), ``secret_sha256``, ``n_repositories``, ``n_owners`` and the
    first ``verdict`` that applies:

    - ``example``: has at least ``example_owners`` owners, or multiple owners and at least ``example_repositories``
      repositories;
    - ``placeholder``: contains a placeholder marker, or has under ``min_entropy`` bits per character;
    - ``live``: has a single owner;
    - ``shared``: has a few owners, e.g. a key that leaked into a fork.

    Null text is treated as empty. All null owners count as one owner, and likewise for repositories. Duplicate rows
    and rows with a null id each get their own result, and duplicates do not inflate the counts.
    """
    df = documents.select(
        "doc_id",
        text_or_empty(),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
    ).withColumn("row_key", F.concat_ws(":", "doc_id", F.xxhash64("text")))
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= example_owners)
            | ((n_owners > 1) & (n_repositories >= example_repositories)),
            "example",
        )
        .when(~F.col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        "kind", "start", "end", "secret_sha256", "n_repositories", "n_owners", "verdict"
    )
    with workspace(documents.sparkSession) as store:
        candidates = store(_find_candidate_secrets(df, min_entropy))
        classified = lookup_join(
            candidates, _aggregate_ownership(candidates), ["secret_sha256"]
        ).withColumn("verdict", verdict)
        reported = classified.filter(
            (F.col("kind") != "opaque") | (F.col("verdict") == "live")
        )
        findings_by_row = materialize(
            reported.groupBy("row_key").agg(
                sort_spans(F.collect_set(finding), _KINDS).alias("found")
            )
        )
    joined = df.select("doc_id", "row_key").join(
        hint_build_side(findings_by_row), "row_key", "left"
    )
    return joined.select("doc_id", F.coalesce("found", F.array()).alias("findings"))
