"""Staging jobs that validate, hash and profile incoming rows before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.functions.hashing import payload_hash_hex
from strongroom.model import LOAD_COLUMNS
from strongroom.operators.constraints import profile_columns
from strongroom.operators.csv_lines import IS_REJECTED, parse_lines
from strongroom.operators.keys import with_hex_keys
from strongroom.operators.staging import add_delivery_metadata
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import CSV_SCHEMA, DELIVERY_LINES, RETAIL
from strongroom.retail.staging import REJECTED_LINES


def stage_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that fail validation so they can be corrected at the source.

    Each rejected line is stored with its raw text, position, first validation error and failing
    column. Headers, empty lines and empty fields are not errors.
    """
    parsed_df = parse_lines(
        RetailData(spark, data_dir).read(DELIVERY_LINES), CSV_SCHEMA
    )
    return open_output_warehouse(spark, output_dir).publish(
        REJECTED_LINES, parsed_df.filter(IS_REJECTED)
    )


def stage_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub hashes, link hash, hash diff and load metadata for each staged row.

    This previews how each row maps to the vault. All rows are retained: null keys produce null
    hashes, and unregistered deliveries have null load metadata.
    """
    data = RetailData(spark, data_dir)
    staged_df = add_delivery_metadata(data.staged, data.deliveries, keep_unlisted=True)
    hashed_df = with_hex_keys(staged_df, data.vault.model)
    hashed_df = hashed_df.withColumn("hash_diff", payload_hash_hex(RETAIL.payload))
    return format_for_display(
        hashed_df,
        "delivery_id",
        *RETAIL.hub_hashes,
        RETAIL.link_hash,
        "hash_diff",
        *LOAD_COLUMNS
    )


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column per delivery: null count, exact distinct count, min and max.

    Comparing deliveries reveals a bad export before it is loaded. String columns also report their
    maximum length and the number of space-padded values, which would create spurious keys.
    """
    return profile_columns(RetailData(spark, data_dir).staged, by="delivery_id")
