"""String cleaning, matching and formatting."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column, evaluate_once

WHITESPACE = " \t\n\r\f\v"


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*[F.nullif(text, F.lit("")) for text in texts])


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords as a case-sensitive substring."""
    return reduce(
        operator.or_, [text.contains(keyword) for keyword in keywords], F.lit(False)
    )


def contains_any_ignore_case(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the lowercase keywords as a substring, ignoring case."""
    return evaluate_once(
        F.lower(text), lambda lower_text: contains_any(lower_text, keywords)
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Remove URLs, keep only ASCII alphanumerics and whitespace, then lowercase and trim. Null becomes empty."""
    without_urls = F.regexp_replace(text, r"http\S+", "")
    # Java matches an enumerated character class ten times as fast as one that uses ranges.
    disallowed_pattern = f"[^{string.ascii_letters}{string.digits}{WHITESPACE}]+"
    return or_empty(
        strip(F.lower(F.regexp_replace(without_urls, disallowed_pattern, "")))
    )


def normalize_short_phrase(text: ColumnOrName, max_words: int) -> Column:
    """Return the trimmed, lowercased text if it has 1 to ``max_words`` words, otherwise null."""
    phrase = strip(text)
    return F.when(
        phrase.rlike(rf"\A\S++(?:\s++\S++){{0,{max_words - 1}}}\z"), F.lower(phrase)
    )


def split_trimmed(text: ColumnOrName, separator: str = ",") -> Column:
    """Split on a literal separator, trim spaces from each part, and drop empty parts."""
    return F.array_remove(
        F.transform(F.split(text, rf"\Q{separator}\E"), lambda part: F.trim(part)), ""
    )


def join_non_null(texts: ColumnOrName, separator: str) -> Column:
    """Concatenate an array's non-null elements. Return an empty string if there are none or the array is null."""
    return F.concat_ws(separator, texts)


def leading_lines(
    text: ColumnOrName, max_lines: int, boilerplate: Sequence[str]
) -> Column:
    """Return the first ``max_lines`` content lines, trimmed, or null if there are none.

    Blank lines, ``[labels]`` and lines containing any of the lowercase ``boilerplate`` phrases are skipped.
    """

    def is_content(line: Column) -> Column:
        is_label = line.startswith("[") & line.endswith("]")
        return (line != "") & ~is_label & ~contains_any_ignore_case(line, boilerplate)

    lines = F.filter(F.transform(F.split(text, "\n"), strip), is_content)
    return first_non_empty(F.array_join(F.slice(lines, 1, max_lines), "\n"))


def format_money_range(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Format two amounts as ``$low - $high``, leaving a null bound blank. Return null if both are null."""
    left, right = (
        or_empty(F.concat(F.lit("$"), as_column(bound).cast("string")))
        for bound in (low, high)
    )
    return F.when(
        F.coalesce(low, high).isNotNull(), F.concat(left, F.lit(" - "), right)
    )


def prefixed_id(
    prefix: Column, natural_key: ColumnOrName, content: ColumnOrName
) -> Column:
    """Build an ID from ``prefix`` and the natural key, falling back to a deterministic hash of ``content``."""
    return F.concat(
        prefix, F.coalesce(first_non_empty(natural_key), F.sha2(content, 256))
    )
