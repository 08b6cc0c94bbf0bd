"""Parse a column of CSV file contents into records.

Header spelling varies between files, so columns are mapped by position. Files may start with a byte order
mark, use CRLF line endings and quote cells that contain commas, quotes or line breaks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.operators.reshape import compute_once

NULL_MARKERS = ("", "N/A")

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_LINE_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_HEADER_PATTERN = rf"\A\uFEFF?({_LINE_PATTERN})"


@dataclass(frozen=True)
class CsvFeed:
    """The layout of a CSV feed: its ordered column names and its ID column.

    An empty name marks a column to ignore, such as a row number.
    """

    name: str
    columns: tuple[str, ...]
    id_column: str

    @property
    def named_columns(self) -> list[str]:
        """The column names, excluding ignored columns."""
        return [name for name in self.columns if name]

    def cells(self, line: Column) -> Column:
        """Parse a line into a struct of strings. Missing cells are null and extra cells are ignored."""
        column_names = [
            name or f"_unnamed_{index}" for index, name in enumerate(self.columns)
        ]
        return F.from_csv(
            line,
            ", ".join(f"`{name}` string" for name in column_names),
            {"escape": '"'},
        )


def parse_cell(cell: Column) -> Column:
    """Return the cell value, or null if it is one of ``NULL_MARKERS``."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def parse_header_names(body: ColumnOrName) -> Column:
    """Return the non-empty column names in the header, or an empty array for a null or empty file."""

    def unquote(cell: Column) -> Column:
        return F.replace(
            F.regexp_replace(cell, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"')
        )

    header = F.concat_ws("", F.lit(","), F.regexp_extract(body, _HEADER_PATTERN, 1))
    return F.array_remove(
        F.transform(
            F.regexp_extract_all(header, F.lit(f",({_CELL_PATTERN})"), 1), unquote
        ),
        "",
    )


def extract_record_lines(body: ColumnOrName) -> Column:
    """Return the non-empty lines after the header, or an empty array for a null or empty file."""
    lines = F.regexp_extract_all(
        F.regexp_replace(body, _HEADER_PATTERN, ""),
        F.lit(rf"(?=[^\r\n]){_LINE_PATTERN}"),
        0,
    )
    return F.coalesce(lines, F.array())


def read_csv_records(files_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Parse all shards of a feed into one DataFrame of file metadata, ``record_index`` and string columns."""
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    lines_df = files_df.filter(F.col("feed") == feed.name).select(
        *passthrough_cols,
        F.posexplode(extract_record_lines("body")).alias("record_index", "_line"),
    )
    data_cols = [
        parse_cell(F.col("_cells")[name]).alias(name) for name in feed.named_columns
    ]
    return compute_once(lines_df, "_cells", feed.cells(F.col("_line"))).select(
        *passthrough_cols, "record_index", *data_cols
    )
