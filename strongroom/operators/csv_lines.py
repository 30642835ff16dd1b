"""Strict CSV parsing and type validation, with a reason for every rejected line.

Spark's CSV reader accepts stray quotes, exponents and thousands separators, and can't report which
line or column failed. Data producers need that, so lines are validated with column expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# A field is enclosed in quotes with inner quotes doubled, or has neither commas nor quotes.
# Possessive quantifiers keep matching linear for fields of any length.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE = rf"\A(?:{FIELD})(?:,(?:{FIELD}))*+\z"
# An empty field is null, so the numeric patterns accept it too.
INTEGER = r"\A(?:[+-]?[0-9]++)?\z"
DECIMAL = r"\A(?:[+-]?[0-9]++(?:\.[0-9]++)?)?\z"

# Splits a line into unquoted field values; evaluates to null if the quoting is malformed.
SPLIT_LINE = f"""
    CASE WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',')
         WHEN raw_line RLIKE r'{LINE}' THEN transform(
             regexp_extract_all(raw_line || ',', r'({FIELD}),'),
             f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f))
    END"""

IS_DATA = "(line_no != 1 AND NOT is_blank)"
IS_ACCEPTED = f"({IS_DATA} AND reason IS NULL)"
IS_REJECTED = f"({IS_DATA} AND reason IS NOT NULL)"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` into the schema's string, integer and decimal columns.

    Empty fields become null, nothing is trimmed, and numbers are rounded to their scale. Adds
    ``is_blank`` and, for invalid lines, ``reason`` and the leftmost ``column_name`` with that
    error. The reason is the first match among ``fields``, ``too_long``, ``not_a_number`` and
    ``out_of_range``. Invalid lines have null values, and only they retain their ``raw_line``.
    """
    split_df = _with_column_evaluated_once(lines, "_fields", SPLIT_LINE)
    fields_df = split_df.selectExpr(
        "*", *(f"get(_fields, {i}) AS `{name}`" for i, name in enumerate(schema.names))
    )
    return _with_column_evaluated_once(
        fields_df, "_fault", _first_error_sql(schema)
    ).selectExpr(
        *(name for name in lines.columns if name != "raw_line"),
        *(
            f"if(_fault IS NULL, {_cast_field_sql(field)}, NULL) AS `{field.name}`"
            for field in schema
        ),
        "raw_line = '' AS is_blank",
        "_fault[0] AS reason",
        "_fault[1] AS column_name",
        "if(_fault IS NULL, NULL, raw_line) AS raw_line",
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many filters use it.

    Spark would inline a plain expression into every filter, until the generated method is too
    large for the JVM to compile. Wrapping it in a generator acts as an optimization barrier.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _cast_field_sql(field: StructField) -> str:
    return f"try_cast(nullif(`{field.name}`, '') AS {field.dataType.simpleString()})"


def _number_pattern(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return INTEGER
    if isinstance(field.dataType, DecimalType):
        return DECIMAL
    raise TypeError(f"CSV column {field.name} must be text, an integer or a decimal")


def _first_error_sql(schema: StructType) -> str:
    """Build SQL for a line's first error as ``array(reason, column_name)``, or null if valid."""
    limits = {
        f.name: f.metadata["max_length"] for f in schema if "max_length" in f.metadata
    }
    numeric = [f for f in schema if not isinstance(f.dataType, StringType)]
    error_conditions = {
        "too_long": {
            name: f"length(`{name}`) > {limit}" for name, limit in limits.items()
        },
        "not_a_number": {
            f.name: f"`{f.name}` NOT RLIKE r'{_number_pattern(f)}'" for f in numeric
        },
        "out_of_range": {
            f.name: f"`{f.name}` != '' AND {_cast_field_sql(f)} IS NULL"
            for f in numeric
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{reason}', '{name}')"
        for reason, by_column in error_conditions.items()
        for name, condition in by_column.items()
    )
    has_all_fields = f"array_size(_fields) <=> {len(schema)}"
    return (
        f"CASE WHEN NOT {has_all_fields} THEN array('fields', NULL) {when_clauses} END"
    )
