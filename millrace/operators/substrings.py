"""Multi-pattern substring matching without a cross join.

A pattern is an array of substrings that must all occur in a text, ignoring case. Each pattern is indexed
by one anchor: the byte n-gram of its substrings that is rarest across patterns. A text is compared only
with patterns whose anchor it contains, which never misses a true match. Using the rarest n-gram avoids
join key skew when patterns share a prefix or a common substring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, evaluate_once
from millrace.functions.labels import first_match
from millrace.functions.text import is_filled
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import top_per_group
from millrace.storage import materialize

# Anchor n-gram widths in bytes. Each substring uses the largest width that fits.
ANCHOR_WIDTHS = (24, 8, 3, 1)
BROADCAST_BYTES = 32 * 1024 * 1024
_OVERHEAD_BYTES_PER_ANCHOR = 96


def build_pattern(*substrings: ColumnOrName) -> Column:
    """Build a pattern that requires all ``substrings`` in any order. Returns null if any is null or empty."""
    lowercased = F.array(*[F.lower(substring) for substring in substrings])
    return F.when(F.forall(lowercased, is_filled), F.sort_array(lowercased))


def _ngram_hashes(text_col: str, width: Column) -> Column:
    """Hash every n-gram of ``width`` bytes in a text. Bytes, unlike characters, can be indexed in constant time."""
    last_start = F.octet_length(text_col) - width + 1

    def hash_ngrams(text_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), last_start)
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(text_bytes, start, width))
        )

    return F.when(
        last_start > 0, evaluate_once(F.col(text_col).cast("binary"), hash_ngrams)
    ).otherwise(F.array())


def _anchors(patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Return each distinct pattern with the hash (``_run``) and ``_width`` of its anchor n-gram."""
    width = first_match(
        (F.octet_length("_needle") >= width, width) for width in ANCHOR_WIDTHS
    )
    ngrams = (
        patterns.select(pattern_col)
        .distinct()
        .withColumn("_needle", F.explode(pattern_col))
        .withColumn("_width", width)
        .select(
            pattern_col,
            "_width",
            F.explode(_ngram_hashes("_needle", F.col("_width"))).alias("_run"),
        )
    )
    ngram_counts = ngrams.groupBy("_run").agg(F.count("*").alias("_shared"))
    rarest_first = ["_shared", F.desc("_width"), "_run"]
    return top_per_group(
        lookup_join(ngrams, ngram_counts, ["_run"]), [pattern_col], rarest_first, 1
    ).drop("_shared")


def _explode_ngrams(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each row into one row per distinct n-gram hash of ``_text``, for the given ``widths``."""
    ngrams = F.array_distinct(
        F.concat(*[_ngram_hashes("_text", F.lit(width)) for width in widths])
    )
    # Spark infers a filter before a non-outer explode, which would compute the n-grams a second time.
    return df.withColumn("_run", ngrams).withColumn("_run", F.explode_outer("_run"))


def match_patterns(
    df: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row once per distinct pattern that its ``text_col`` matches, with that pattern added.

    ``pattern_col`` is a column of ``patterns`` created by ``build_pattern``. If the anchors' estimated size is at most
    ``broadcast_bytes``, they are broadcast and ``df`` is not shuffled.
    """
    anchors = materialize(_anchors(patterns, pattern_col))
    anchor_bytes = (
        F.octet_length(F.concat_ws("", pattern_col)) + _OVERHEAD_BYTES_PER_ANCHOR
    )
    anchor_stats = anchors.agg(
        F.collect_set("_width"), F.sum(anchor_bytes), F.max(F.size(pattern_col))
    )
    widths, total_bytes, max_substrings = anchor_stats.collect()[0]
    widths = sorted(widths) or [max(ANCHOR_WIDTHS)]

    texts = df.withColumn("_text", F.lower(text_col))
    if (total_bytes or 0) <= broadcast_bytes:
        candidates = _explode_ngrams(texts, widths).join(F.broadcast(anchors), "_run")
    else:
        # Shuffle the n-grams with a hash of their text instead of the full text, then join the text back.
        texts = texts.withColumn("_text_id", F.xxhash64("_text"))
        ngrams = _explode_ngrams(texts.select("_text_id", "_text").distinct(), widths)
        candidates = texts.join(
            ngrams.join(anchors, "_run").select("_text_id", pattern_col).distinct(),
            "_text_id",
        )
    for index in range(max_substrings or 0):
        substring = F.get(pattern_col, index)
        candidates = candidates.filter(
            substring.isNull() | F.col("_text").contains(substring)
        )
    return candidates.select(*df.columns, pattern_col)


def contains_join(
    left: DataFrame, right: DataFrame, text_col: str, substring_col: str
) -> DataFrame:
    """Join rows where the left ``text_col`` contains the right ``substring_col``, ignoring case.

    Null and empty substrings never match.
    """
    right = materialize(right.withColumn("_pattern", build_pattern(substring_col)))
    return (
        match_patterns(left, text_col, right, "_pattern")
        .join(right, "_pattern")
        .drop("_pattern")
    )
