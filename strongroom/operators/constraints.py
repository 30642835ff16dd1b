"""Not-null checks, uniqueness checks and column profiles, computed from the data."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.combine import union_by_name


@dataclass(frozen=True)
class KeyCheck:
    """A uniqueness check on a table's key columns. Nulls compare as equal."""

    table_name: str
    key_name: str
    rows: DataFrame
    columns: Sequence[str]

    @property
    def labels(self) -> list[str]:
        return [f"'{self.table_name}' AS table_name", f"'{self.key_name}' AS key_name"]


def count_nulls(df: DataFrame, by: str, required_columns: Sequence[str]) -> DataFrame:
    """Count nulls per ``by`` group and required column, marking null-free groups as complete."""
    counts = df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(f"count_if(`{name}` IS NULL) AS `{name}`")
            for name in required_columns
        ),
    )
    is_complete = " AND ".join(f"`{name}` = 0" for name in required_columns)
    return counts.withColumn("is_complete", F.expr(is_complete)).unpivot(
        [by, "row_count", "is_complete"],
        list(required_columns),
        "column_name",
        "null_rows",
    )


def repeated_keys(checks: Sequence[KeyCheck]) -> DataFrame:
    """Return each duplicate key value as JSON, with its row count in ``copies``."""

    def find_duplicates(check: KeyCheck) -> DataFrame:
        dtypes = dict(check.rows.dtypes)
        fields = ", ".join(
            (
                f"lower(hex(`{name}`)) AS `{name}`"
                if dtypes[name] == "binary"
                else f"`{name}`"
            )
            for name in check.columns
        )
        key_value = (
            f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS key_value"
        )
        counts = check.rows.groupBy(*check.columns).count().filter("count > 1")
        return counts.selectExpr(*check.labels, key_value, "count AS copies")

    return union_by_name(map(find_duplicates, checks))


def summarize_key_checks(
    checks: Sequence[KeyCheck], duplicates: DataFrame
) -> DataFrame:
    """Return one summary row per check, using table row counts and ``repeated_keys`` output."""
    labelled_dfs = [check.rows.selectExpr(*check.labels) for check in checks]
    return (
        union_by_name([*labelled_dfs, duplicates.drop("key_value")])
        .groupBy("table_name", "key_name")
        .agg(
            F.expr("count_if(copies IS NULL) AS row_count"),
            F.expr(
                "count_if(copies IS NULL) - coalesce(sum(copies - 1), 0) AS distinct_keys"
            ),
            F.expr("count(copies) AS repeated_keys"),
            F.expr("coalesce(max(copies), 1) AS most_copies"),
        )
        .join(_build_check_labels(checks), ["table_name", "key_name"], "right")
        .fillna(0)
    )


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute each column's null count, exact distinct count, min and max per ``by`` group.

    Columns of the same type are unpivoted and counted by value, so each is read once and compared
    using its native ordering. String columns also get their maximum length and the number of rows
    with leading or trailing spaces.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.drop(by).dtypes:
        columns_by_type[data_type].append(name)

    def profile_columns_of_type(data_type: str) -> DataFrame:
        metrics = [
            "sum(if(value IS NULL, count, 0)) AS null_rows",
            "count(value) AS distinct_values",
            "CAST(min(value) AS STRING) AS min_value",
            "CAST(max(value) AS STRING) AS max_value",
        ]
        if data_type == "string":
            metrics += [
                "max(length(value)) AS max_length",
                "sum(if(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS padded_rows",
            ]
        unpivoted = df.unpivot(by, columns_by_type[data_type], "column_name", "value")
        counts = unpivoted.groupBy(by, "column_name", "value").count()
        return counts.groupBy(by, "column_name").agg(*map(F.expr, metrics))

    return union_by_name(map(profile_columns_of_type, columns_by_type))


def _build_check_labels(checks: Sequence[KeyCheck]) -> DataFrame:
    values = ", ".join(
        f"('{check.table_name}', '{check.key_name}')" for check in checks
    )
    return checks[0].rows.sparkSession.sql(
        f"VALUES {values} AS checks(table_name, key_name)"
    )
