"""Read yearly CSV files whose columns differ in order and number.

Spark's CSV reader applies one header to all files by position, and reading each file separately does not scale to
thousands of files. Instead, the files are read as numbered lines in one scan, and each line is joined to its header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.functions.delimited import split_fields
from roadledger.functions.sql import commas, literal, alias_columns
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import materialize

ENCODING = "ISO-8859-1"

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Return the ``file_name`` of every non-empty matching file, without opening the files."""
    return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).selectExpr(
        _FILE_NAME
    )


def read_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv", only: str = "true"
) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and undecoded ``content`` for every line of the matching files.

    Large files are split across tasks as usual; line numbers are offset by the line counts of the preceding splits.

    Args:
        only: SQL predicate on ``file_name``. Files that do not match are not opened.
    """
    raw_lines = spark.read.text(folder, pathGlobFilter=pattern).selectExpr(
        _FILE_NAME,
        "_metadata.file_block_start AS split",
        "CAST(value AS BINARY) AS content",
    )
    lines = materialize(
        raw_lines.filter(only).selectExpr(
            "*", "monotonically_increasing_id() AS serial"
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits = lines.groupBy("file_name", "split").agg(
        *alias_columns(lines="count(*)", last="max(serial)")
    )
    offsets = materialize(
        splits.select(
            "file_name", "split", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    with_offsets = lookup_join(
        lines, offsets, ["file_name", "split"], spread_by="serial"
    )
    return with_offsets.selectExpr("file_name", "serial + shift AS line_no", "content")


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str],
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse lines into string ``fields``, skipping empty lines and each file's header (its lowest ``line_no``).

    A field is null if it is empty, missing from the header, or past the end of the line. Extra columns are ignored.
    If a header contains duplicate column names, the last one is used.

    Args:
        header_names: Mapping from field name to header name, where they differ.

    Raises:
        FileNotFoundError: If ``lines`` is empty.
    """
    source_names = ((header_names or {}).get(field, field) for field in fields)
    reverse_positions = (
        f"nullif(array_position(reverse(cells), {literal(name)}), 0)"
        for name in source_names
    )
    positions = commas(
        f"int(size(cells) - {position})" for position in reverse_positions
    )
    first_lines = lines.groupBy("file_name").agg(
        *alias_columns(header_line="min(line_no)", content="min_by(content, line_no)")
    )
    headers = materialize(
        _decode_and_split_lines(first_lines).selectExpr(
            "file_name", "header_line", f"array({positions}) AS at"
        )
    )
    if headers.isEmpty():
        raise FileNotFoundError(
            "There is no input file to read: not even a header line was found."
        )
    records = lookup_join(lines, headers, "file_name", "inner", spread_by="line_no")
    records = _decode_and_split_lines(
        records.filter("line_no <> header_line AND length(content) > 0")
    )
    field_exprs = (
        f"get(cells, at[{index}]) AS {field}" for index, field in enumerate(fields)
    )
    return records.selectExpr("file_name", "line_no", *field_exprs)


def _decode_and_split_lines(lines: DataFrame) -> DataFrame:
    decoded = lines.selectExpr("*", f"decode(content, '{ENCODING}') AS line")
    return decoded.selectExpr("*", f"{split_fields('line')} AS cells")
