"""Import individual CSV exports and trace metrics back to their source import."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.errors import NullKeyError
from strongroom.functions.measures import total
from strongroom.functions.times import as_utc, micros
from strongroom.operators.keys import has_null
from strongroom.operators.ranking import number_rows
from strongroom.operators.staging import add_report_period
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import CSV_SCHEMA, DEFAULT_SOURCE, DELIVERIES
from strongroom.retail.staging import STAGED_LINES, parse_files, write_lines
from strongroom.sources.csv_files import read_csv, scan_lines
from strongroom.sources.records import from_records
from strongroom.sources.scratch import materialize
from strongroom.vault.loader import Vault
from strongroom.vault.lookups import lookup_versions


def import_export(
    vault: Vault,
    csv_path: str,
    month: date,
    load_ts: datetime,
    source: str = DEFAULT_SOURCE,
    lenient: bool = False,
) -> None:
    """Stage a CSV file or directory as one delivery, register it, and load it into the vault.

    By default, an invalid value or null key fails the import and nothing is written. With
    ``lenient``, invalid lines are quarantined and a null key causes the delivery to be logged as
    rejected. Imports are identified by ``load_ts``, so reruns are idempotent.
    """
    spark = vault.warehouse.spark
    delivery_id = micros(load_ts)
    vault.check_time(load_ts)
    record = {
        "delivery_id": delivery_id,
        "report_period": month.replace(day=1),
        "is_full": True,
    }
    record |= {"load_source": source, "load_ts": as_utc(load_ts)}
    delivery = from_records(spark, [record], DELIVERIES.schema)
    with vault.warehouse.transaction() as tx:
        if tx.read(DELIVERIES).filter(F.col("delivery_id") == delivery_id).isEmpty():
            if lenient:
                parsed = parse_files(scan_lines(spark.read, csv_path), delivery_id)
                write_lines(tx, parsed, delivery)
            else:
                rows = add_report_period(read_csv(spark, csv_path, CSV_SCHEMA), month)
                staged = tx.append(
                    STAGED_LINES, rows.withColumn("delivery_id", F.lit(delivery_id))
                )
                if not staged.filter(has_null(vault.model.key_columns)).isEmpty():
                    raise NullKeyError(f"null key columns in {csv_path}")
            tx.append(DELIVERIES, delivery.coalesce(1))
    vault.load_deliveries(vault.warehouse.read(STAGED_LINES, [delivery_id]), delivery)


def trace_imports(data: RetailData, requests: DataFrame) -> DataFrame:
    """Return the requested links' metrics as of each delivery, with the originating delivery.

    Deliveries are numbered in arrival order, including those that loaded no rows.
    """
    load_times = data.deliveries.selectExpr("load_ts AS as_of")
    snapshots = materialize(number_rows(load_times, [], ["as_of"], "snapshot_id"))
    aggregates = [
        F.count("*").alias("members"),
        *(total(name).alias(name) for name in ("sales", "profit")),
    ]
    source_imports = snapshots.selectExpr(
        "as_of AS valid_from", "int(snapshot_id) AS version_import_no"
    )
    versions = lookup_versions(data.vault, requests, snapshots, *aggregates)
    return versions.join(source_imports, "valid_from", "left").selectExpr(
        "int(snapshot_id) AS import_no",
        "as_of",
        data.vault.model.link_hash,
        "version_import_no",
        "members",
        "sales",
        "profit",
    )
