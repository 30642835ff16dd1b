"""Format stored values for display and downstream tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_hex(col_name: str) -> Column:
    """Convert a binary column to lowercase hex."""
    return F.expr(f"lower(hex(`{col_name}`))")


def format_for_display(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns (all by default), formatting hashes as hex and ``valid_to`` as a UTC string.

    An open-ended ``valid_to`` falls in the year 9999, which overflows nanosecond timestamps.
    """
    dtypes = dict(df.dtypes)

    def format_column(col_name: str) -> Column | str:
        if dtypes[col_name] == "binary":
            return as_hex(col_name).alias(col_name)
        if col_name == "valid_to":
            return F.date_format(col_name, "yyyy-MM-dd HH:mm:ss").alias(col_name)
        return col_name

    return df.select(*map(format_column, columns or dtypes))
