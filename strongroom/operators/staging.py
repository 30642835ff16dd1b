"""Cast source rows to a schema and add their reporting period and load metadata."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strongroom.functions.times import timestamp_literal


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to their declared types, like a database insert.

    Numbers are rounded to their scale, with ties away from zero. A value that cannot be parsed,
    overflows or exceeds its column's ``max_length`` fails the job and is reported in the error.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        cast_value = raw_value.try_cast(field.dataType)
        is_invalid = raw_value.isNotNull() & cast_value.isNull()
        if max_length := field.metadata.get("max_length"):
            is_invalid |= F.length(cast_value) > max_length
        error = F.raise_error(
            F.concat(F.lit(f"{field.name} can't hold "), raw_value.cast("string"))
        )
        return (
            F.when(is_invalid, error)
            .otherwise(cast_value)
            .alias(field.name, metadata=field.metadata)
        )

    return df.select(*map(cast_field, schema))


def add_report_period(df: DataFrame, report_date: date) -> DataFrame:
    """Set ``report_period`` to the first day of the month containing ``report_date``."""
    return df.withColumn("report_period", F.lit(report_date.replace(day=1)))


def add_delivery_period(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Set each row's ``report_period`` from ``deliveries``, or to null if there is no match."""
    periods = deliveries.select("delivery_id", "report_period")
    return df.drop("report_period").join(periods, "delivery_id", "left")


def add_load_metadata(df: DataFrame, load_ts: datetime, source: str) -> DataFrame:
    """Add the same load timestamp and record source to every row."""
    return df.withColumns(
        {"s_load_dts": timestamp_literal(load_ts), "s_load_source": F.lit(source)}
    )


def add_delivery_metadata(
    df: DataFrame, deliveries: DataFrame, *extra_exprs: str, keep_unlisted: bool = False
) -> DataFrame:
    """Add each row's load timestamp, record source and ``extra_exprs`` from ``deliveries``."""
    load_metadata = deliveries.selectExpr(
        "delivery_id",
        "load_ts AS s_load_dts",
        "load_source AS s_load_source",
        *extra_exprs,
    )
    return df.join(load_metadata, "delivery_id", "left" if keep_unlisted else "inner")
