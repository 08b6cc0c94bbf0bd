"""Small synthetic corpora for testing text operators."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.storage import materialize
from tests.compare import get_physical_plan

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "é😀  \x00 ÉÉ", "a\r\nb\x0bc\x0cd"]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "count",
    "score",
    "spans",
    "start",
    "bucket",
    "component",
    "bytes",
    "words",
    "row_key",
    "first",
    "vector",
)


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Outputs for different seeds have no phrases in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int) -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(seed, num_words))


def replace_random_words(original: Sequence[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones and return the resulting text."""
    edited = list(original)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited)), num_edits),
        words(-seed, num_edits),
        strict=True,
    ):
        edited[index] = f"{word}{seed}"
    return " ".join(edited)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to test for name collisions."""
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("extra")))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with a few partitions. IDs are sequential from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Materialize rows as a table that Spark can scan without Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    )


def split(text: str | None) -> list[bytes]:
    """Tokenize text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def shingles(tokens: Sequence, width: int) -> set[tuple]:
    """Return the set of ``width``-word shingles. A shorter, non-empty input produces a single shingle."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan does not process rows in Python."""
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
