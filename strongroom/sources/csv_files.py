"""Read CSV files as typed rows or numbered lines. Files of any size are read in parallel splits.

A delivered file lands as ``delivery_id=<n>/file_id=<n>.csv``. A large file may instead be sent in
parts, one per directory, as ``delivery_id=<n>/file_id=<n>/first_line=<n>/<any name>``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from strongroom.operators.staging import cast_to_schema
from strongroom.sources.scratch import materialize

PART_COLUMNS = ["delivery_id", "file_id", "first_line"]
PART_PATH_PATTERN = (
    r"/delivery_id=(-?\d+)/file_id=(-?\d+)(?:\.[^/]+|/first_line=(-?\d+)/[^/]+)$"
)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with headers, mapping columns to ``schema`` by position.

    Any malformed line or invalid value fails the job. To keep valid lines and report invalid ones,
    read the files with ``scan_lines`` instead.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path, schema=string_schema, header=True, escape='"', mode="FAILFAST"
    )
    return cast_to_schema(raw_df, schema)


def list_parts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the ``path`` and ``PART_COLUMNS`` of every landed file without reading its contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return _with_part_columns(files.select("path"))


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read each line as ``raw_line``, with its source ``path`` and ``split`` offset."""
    lines = reader.option("recursiveFileLookup", True).text(paths)
    return lines.selectExpr(
        "value AS raw_line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that records the row order of ``scan_lines``.

    Materialize the result before passing it to ``count_lines_per_split``.
    """
    return lines.withColumn("position", F.monotonically_increasing_id())


def count_lines_per_split(
    lines: DataFrame, delivery_id: int | None = None
) -> DataFrame:
    """Return each split's ``PART_COLUMNS``, ``lines`` count and position-to-line offset (``shift``).

    Only the per-split counts are sorted: a line's number is its index within its split plus the
    line count of the preceding splits. If ``delivery_id`` is given, files may have any name, and
    ``file_id`` falls back to a hash of the path when it can't be parsed from it.
    """
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_part_columns(
            lines.groupBy("path", "split").agg(F.count("*"), F.min("position")),
            delivery_id,
        )
        .toDF("path", "split", "lines", "start", *PART_COLUMNS)
        .withColumn("lines_before", F.sum("lines").over(preceding_window))
        .selectExpr(
            "path",
            "split",
            *PART_COLUMNS,
            "lines",
            "coalesce(lines_before, 0) - start AS shift",
        )
    )


def number_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the lines in the counted ``splits``, with ``PART_COLUMNS`` and ``line_no`` added."""
    numbered = lines.join(splits.drop("lines"), ["path", "split"])
    numbered = numbered.withColumn("line_no", F.expr("first_line + position + shift"))
    return numbered.drop("path", "split", "position", "shift")


def _with_part_columns(files: DataFrame, delivery_id: int | None = None) -> DataFrame:
    def extract_number(group: int) -> str:
        return (
            f"try_cast(regexp_extract(path, r'{PART_PATH_PATTERN}', {group}) AS BIGINT)"
        )

    invalid_path_error = "raise_error('not named as a delivered file: ' || path)"
    delivery_expr = (
        f"coalesce({extract_number(1)}, {invalid_path_error})"
        if delivery_id is None
        else f"{delivery_id}L"
    )
    return files.selectExpr(
        "*",
        f"{delivery_expr} AS delivery_id",
        f"coalesce({extract_number(2)}, xxhash64(path)) AS file_id",
        f"coalesce({extract_number(3)}, 1) AS first_line",
    )
