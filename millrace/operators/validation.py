"""Validate records and split them into accepted and rejected sets.

A rule is a column expression that evaluates to the rejection reason, or to null if the row passes.
"""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import is_filled
from millrace.operators.reshape import compute_once
from millrace.sources.documents import is_json


class ValidationResult(NamedTuple):
    """Disjoint sets of accepted and rejected records. Rejected records have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def rule(message: str, is_invalid: Callable[[Column], Column], *columns: str) -> Column:
    """Reject rows where ``is_invalid`` is true for any column, listing all failing columns as ``message: a, b``."""
    failures = {name: is_invalid(F.col(name)) for name in columns}
    failed_cols = F.concat_ws(
        ", ", *[F.when(failed, name) for name, failed in failures.items()]
    )
    return F.when(
        reduce(operator.or_, failures.values()),
        F.concat(F.lit(f"{message}: "), failed_cols),
    )


def required(*columns: str) -> Column:
    """Reject rows where any of the columns is null or empty."""
    return rule(
        "Missing required fields",
        lambda value: ~is_filled(value.cast("string")),
        *columns,
    )


def readable(
    type_name: str, parse: Callable[[Column], Column], *columns: str
) -> Column:
    """Reject rows where any of the columns has a non-null value that cannot be parsed as ``type_name``."""
    return rule(
        f"Unreadable {type_name}",
        lambda text: text.isNotNull() & parse(text).isNull(),
        *columns,
    )


def parseable(message: str, parse: Callable[[str], Column], column: str) -> Column:
    """Reject rows where ``column`` is non-null but cannot be parsed, with the reason ``message: value``."""
    return F.when(parse(column).isNull(), F.concat(F.lit(f"{message}: "), column))


def valid_json(*columns: str) -> Column:
    """Reject rows where a column is neither null nor a single complete JSON value."""
    return rule(
        "Invalid JSON", lambda text: text.isNotNull() & ~is_json(text), *columns
    )


def with_rejection_reason(df: DataFrame, *rules: Column) -> DataFrame:
    """Add a ``reason`` column from the first rule that each row fails, or null if it passes all rules."""
    return compute_once(df, "reason", F.coalesce(*rules))


def split_valid_rejected(df: DataFrame) -> ValidationResult:
    """Split the output of ``with_rejection_reason`` into accepted and rejected records."""
    is_valid = F.col("reason").isNull()
    return ValidationResult(df.filter(is_valid).drop("reason"), df.filter(~is_valid))


def validate(df: DataFrame, *rules: Column) -> ValidationResult:
    """Apply the rules in order. The first rule that a row fails determines its rejection reason."""
    return split_valid_rejected(with_rejection_reason(df, *rules))
