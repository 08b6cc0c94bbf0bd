"""Redact PII and the terms that disclose it (Sanchez and Batet, JASIST 2016).

Masking an address is not enough if the text still contains a name or street that only co-occurs with that address in
the corpus. The information content of a protected entity ``e`` is ``-log p(e)``, and the amount a term ``t`` discloses
is their pointwise mutual information ``log(p(e, t) / (p(e) p(t)))``, with probabilities estimated from document
frequencies. A term that discloses nearly all of an entity's information is replaced by a safe generalisation, or
removed if there is none. This applies globally if several texts support the pair, and otherwise only in documents that
contain the entity.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import text_or_empty
from millrace.llm.spans import (
    Detector,
    detect,
    sort_spans,
    let,
    matches,
    empty_spans,
    replaced,
    span,
    with_placeholders,
    drop_nested_spans,
)
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import compute_once
from millrace.storage import Store, hint_build_side, materialize, workspace

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REDACTION_PLACEHOLDER = "[REDACTED]"
# Maximum count and length of the common, safe terms to broadcast. They make up most of any text, so they are filtered
# out before the lookup join.
_COMMON_TERMS, _COMMON_LENGTH = 100_000, 32
# Smoothing prior: a low-support pair is scored as if its term also occurred in this many randomly sampled documents.
_PRIOR_DOCUMENTS = 0.5


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_valid_card_number(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), luhn_term)
    return F.length(_extract_digits(number)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# PII with a fixed format. The lookbehinds and possessive quantifiers do not change what matches; they keep matching
# linear and avoid stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PII_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, literal="@"),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Detector("card", "[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: F.length(_extract_digits(number)).between(10, 15),
        literal="+",
    ),
)
PATTERN_KINDS = tuple(detector.kind for detector in PII_DETECTORS)


def named_entity_detector(kind: str, *names: str) -> Detector:
    """Build a case-insensitive detector for words or phrases, such as names of people, places or conditions."""
    alternatives = "|".join(
        re.escape(name) for name in sorted(names, key=len, reverse=True)
    )
    return Detector(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _generalise_term(term: Column, prefix_length: int) -> Column:
    """Generalise a term to its prefix, e.g. ``90210`` to ``902*``. Return null unless it is longer than the prefix."""
    return F.when(
        F.length(term) > prefix_length,
        F.concat(F.left(term, F.lit(prefix_length)), F.lit("*")),
    )


def _explode_concepts(df: DataFrame, prefix_length: int, *columns: str) -> DataFrame:
    """Explode each text into one row per distinct term and per distinct generalisation."""

    def append_generalisations(terms: Column) -> Column:
        return F.concat(
            terms,
            F.array_distinct(
                F.transform(terms, lambda term: _generalise_term(term, prefix_length))
            ),
        )

    concepts = let(
        F.array_distinct(_extract_terms(F.lower("text"))), append_generalisations
    )
    return df.select(*columns, F.explode(concepts).alias("concept")).dropna(
        subset="concept"
    )


def _find_entity_mentions(
    df: DataFrame, protected: Sequence[Detector], store: Store
) -> DataFrame:
    """Return one row per entity and distinct text, with ``copies`` and ``entity_documents`` counts.

    Entities that occur in exactly the same texts have identical statistics, so they are deduplicated to one
    representative. The terms of a directory with thousands of addresses are then paired with only a few of them.
    """
    entities = df.select(
        "text_key", F.explode(_hash_entities(F.col("text"), protected)).alias("entity")
    )
    mentions = store(
        entities.groupBy("entity", "text_key").agg(F.count("*").alias("copies"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("entity_documents"),
        F.bit_xor("text_key").alias("company"),
    )
    entity_groups = entity_stats.groupBy("company", "texts", "entity_documents")
    representatives = entity_groups.agg(F.min("entity").alias("entity"))
    return store(
        lookup_join(
            mentions, representatives.select("entity", "entity_documents"), ["entity"]
        )
    )


def _hash_entities(text: Column, protected: Sequence[Detector]) -> Column:
    """Return the distinct hashes of a text's protected entities, normalising case and number formatting."""

    def hash_entity(match: Column) -> Column:
        is_number = match["kind"].isin("card", "phone")
        return F.xxhash64(
            match["kind"],
            F.when(is_number, _extract_digits(match["value"])).otherwise(
                F.lower(match["value"])
            ),
        )

    return F.array_distinct(F.transform(detect(text, protected), hash_entity))


def _count_cooccurrences(
    df: DataFrame, mentions: DataFrame, prefix_length: int, store: Store
) -> DataFrame:
    """Count the distinct ``texts`` and the ``joint_documents`` for each co-occurring entity and concept."""
    mentions = hint_build_side(mentions)
    texts_with_entities = (
        df.join(mentions, "text_key", "left_semi").select("text_key", "text").distinct()
    )
    cooccurrences = _explode_concepts(
        texts_with_entities, prefix_length, "text_key"
    ).join(mentions, "text_key")
    counts = F.count("*").alias("texts"), F.sum("copies").alias("joint_documents")
    return store(
        cooccurrences.groupBy("entity", "entity_documents", "concept").agg(*counts)
    )


def _document_frequencies(df: DataFrame, prefix_length: int) -> DataFrame:
    return (
        _explode_concepts(df, prefix_length)
        .groupBy("concept")
        .agg(F.count("*").alias("concept_documents"))
    )


def _score_disclosures(
    pairs: DataFrame, frequencies: DataFrame, n_documents: int, min_support: int
) -> DataFrame:
    """Compute the ``disclosure`` score and ``supported`` flag for each entity-concept pair."""
    pair_stats = lookup_join(
        pairs.filter(F.col("entity_documents") < n_documents), frequencies, ["concept"]
    )
    is_supported = F.col("texts") >= min_support
    p_entity = F.col("entity_documents") / n_documents
    prior = F.when(is_supported, 0.0).otherwise(_PRIOR_DOCUMENTS)
    p_entity_given_concept = (F.col("joint_documents") + prior * p_entity) / (
        F.col("concept_documents") + prior
    )
    information = F.log(n_documents / F.col("entity_documents"))
    disclosure = (information + F.log(p_entity_given_concept)) / information
    return pair_stats.select(
        "entity",
        "concept",
        is_supported.alias("supported"),
        disclosure.alias("disclosure"),
    )


def disclosure_risks(
    documents: DataFrame,
    protected: Sequence[Detector] = PII_DETECTORS,
    min_support: int = 3,
    generalise_to: int = 3,
) -> DataFrame:
    """Return the ``disclosure`` score of each ``concept`` that co-occurs with a ``protected`` entity.

    A concept is a term or a generalisation. Its score is its pointwise mutual information with an entity divided by
    that entity's information content, maximised over entities. The score is 1 if it never occurs without the entity.

    Every pair is scored. Pairs seen in fewer than ``min_support`` distinct texts are smoothed towards zero with a
    prior of half a document, since a rare word may co-occur with an address by chance. Such pairs score higher when
    they occur in more documents or the entity is rarer. An entity present in every document has no information to
    disclose.
    """
    df = documents.select(text_or_empty()).withColumn("text_key", F.xxhash64("text"))
    with workspace(documents.sparkSession) as store:
        pairs = _count_cooccurrences(
            df, _find_entity_mentions(df, protected, store), generalise_to, store
        )
        scored = _score_disclosures(
            pairs, _document_frequencies(df, generalise_to), df.count(), min_support
        )
        return materialize(
            scored.groupBy("concept").agg(F.max("disclosure").alias("disclosure"))
        )


def _build_redaction_rules(risky_pairs: DataFrame, generalise_to: int) -> DataFrame:
    """Return each risky term, its ``everywhere`` flag and its ``general`` form (null if that is globally risky)."""
    concepts = risky_pairs.groupBy("concept").agg(
        F.max("supported").alias("everywhere")
    )
    terms = concepts.toDF("term", "everywhere").withColumn(
        "general", _generalise_term(F.col("term"), generalise_to)
    )
    joined = terms.join(
        concepts.filter("everywhere").select("concept"),
        F.col("general") == F.col("concept"),
        "left",
    )
    return joined.select(
        "term",
        "everywhere",
        F.when(F.col("concept").isNull(), F.col("general")).alias("general"),
    )


def _local_risks(risky_pairs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Map the concept of each low-support risky pair to the texts that contain its entity."""
    low_support_pairs = risky_pairs.filter(~F.col("supported"))
    return (
        low_support_pairs.join(hint_build_side(mentions), "entity")
        .select("text_key", "concept")
        .distinct()
    )


def _find_safe_terms(
    frequencies: DataFrame, rules: DataFrame, n_documents: int
) -> DataFrame:
    is_common = (F.col("concept_documents") >= n_documents / _COMMON_TERMS) & (
        F.length("concept") <= _COMMON_LENGTH
    )
    common_terms = (
        frequencies.filter(is_common)
        .orderBy(F.desc("concept_documents"), "concept")
        .limit(_COMMON_TERMS)
    )
    return common_terms.select(F.col("concept").alias("term")).join(
        rules, "term", "left_anti"
    )


def _find_redaction_positions(
    df: DataFrame, rules: DataFrame, local_risks: DataFrame, safe_terms: DataFrame
) -> DataFrame:
    """Collect the position and generalisation of each term to redact into ``treated``, per ``row_key``."""
    terms = df.select(
        "row_key",
        "text_key",
        F.posexplode(_extract_terms(F.col("text"))).alias("place", "term"),
    )
    remaining_terms = terms.withColumn("term", F.lower("term")).join(
        F.broadcast(safe_terms), "term", "left_anti"
    )
    candidates = remaining_terms.join(hint_build_side(rules), "term")
    for join_key in ("term", "general"):
        risks = (
            hint_build_side(local_risks)
            .toDF("text_key", join_key)
            .withColumn(f"{join_key}_tells", F.lit(True))
        )
        candidates = candidates.join(risks, ["text_key", join_key], "left")
    terms_to_redact = candidates.filter(F.col("everywhere") | F.col("term_tells"))
    generalisation = F.when(F.col("general_tells").isNull(), F.col("general")).alias(
        "general"
    )
    return terms_to_redact.groupBy("row_key").agg(
        F.collect_set(F.struct("place", generalisation)).alias("treated")
    )


def _build_redaction_spans(text: Column, redactions: Column) -> Column:
    """Build a span for each term in ``redactions``, with its replacement as the value."""

    def build_spans(terms: Column) -> Column:
        def to_span(entry: Column) -> Column:
            term = terms[entry["place"]]
            kind = F.when(entry["general"].isNull(), "removed").otherwise("generalised")
            return span(
                term["start"],
                term["end"],
                kind,
                F.coalesce(entry["general"], F.lit(REDACTION_PLACEHOLDER)),
            )

        return F.transform(redactions, to_span)

    return F.when(redactions.isNull(), empty_spans()).otherwise(
        let(matches(text, _TERM_PATTERN, "term"), build_spans)
    )


def sanitise(
    documents: DataFrame,
    *passthrough_cols: str,
    protected: Sequence[Detector] = PII_DETECTORS,
    threshold: float = 0.95,
    min_support: int = 3,
    generalise_to: int = 3,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text``, ``passthrough_cols`` and the redacted ``spans`` for every row.

    A ``protected`` entity is replaced by its kind in brackets. Terms with a disclosure of at least ``threshold`` (see
    ``disclosure_risks``) are ``generalised`` to their first ``generalise_to`` characters or ``removed``. Spans use
    offsets into the original text, are sorted by start and then kind, and contain the replacement, never the original
    value. A term inside a protected entity gets no separate span.

    A term is redacted in all documents if it co-occurs with the entity it discloses in at least ``min_support``
    distinct texts, and otherwise only in documents that contain the entity.

    Null text is treated as empty. Duplicate rows and rows with a null id each get their own result. Duplicates count
    towards probabilities but not towards support.
    """
    df = documents.select(
        "doc_id",
        text_or_empty(),
        F.struct(F.lit(0), *passthrough_cols).alias("carried"),
    )
    df = df.withColumn("text_key", F.xxhash64("text")).withColumn(
        "row_key", F.concat_ws(":", "doc_id", "text_key")
    )
    with workspace(documents.sparkSession) as store:
        mentions = _find_entity_mentions(df, protected, store)
        pairs = _count_cooccurrences(df, mentions, generalise_to, store)
        frequencies = store(_document_frequencies(df, generalise_to))
        n_documents = df.count()
        scored = _score_disclosures(pairs, frequencies, n_documents, min_support)
        risky_pairs = store(scored.filter(F.col("disclosure") >= threshold))
        rules = store(_build_redaction_rules(risky_pairs, generalise_to))
        local_risks = store(_local_risks(risky_pairs, mentions))
        safe_terms = _find_safe_terms(frequencies, rules, n_documents)
        positions = materialize(
            _find_redaction_positions(df, rules, local_risks, safe_terms)
        )

    text = F.col("text")
    all_spans = F.concat(
        with_placeholders(detect(text, protected)),
        _build_redaction_spans(text, F.col("treated")),
    )
    kinds = [*(detector.kind for detector in protected), "generalised", "removed"]
    spans = drop_nested_spans(sort_spans(all_spans, kinds), "generalised", "removed")
    annotated = compute_once(
        df.join(hint_build_side(positions), "row_key", "left"), "spans", spans
    )
    passthrough_exprs = (
        F.col("carried")[name].alias(name) for name in passthrough_cols
    )
    return annotated.select(
        "doc_id",
        replaced(text, F.col("spans")).alias("text"),
        *passthrough_exprs,
        "spans",
    )
