"""Test data builders for small staged deliveries. Stores, products and amounts are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from strongroom.retail.model import CSV_SCHEMA, DELIVERIES, STAGED_SALES
from strongroom.sources.records import Record, from_records
from strongroom.vault.loader import Vault

OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 1)
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)

HEADER = ",".join(CSV_SCHEMA.names)
# Covers an exact duplicate, a negative profit, a non-terminating decimal quotient, two cities
# sharing a postal code, a leading zero and null measures.
EXPORT_CSV = f"""{HEADER}
Standard,Consumer,US,Salem,Oregon,97301,West,Furniture,Chairs,80,2,0.2,10
Standard,Consumer,US,Salem,Oregon,97301,West,Furniture,Chairs,80,2,0.2,10
Standard,Consumer,US,Salem,Oregon,97301,West,Furniture,Chairs,10,1,0.3,-4
Standard,Consumer,US,Keizer,Oregon,97301,West,Furniture,Chairs,50,1,0,5
Express,Corporate,US,Burlington,Vermont,05401,East,Technology,Phones,200,4,0.5,
Express,Corporate,US,Burlington,Vermont,05401,East,Technology,Phones,,1,0.1,3
Express,Corporate,US,Burlington,Vermont,05401,East,Technology,Phones,90,1,,30
"""
DEFAULT_SALE = {
    "ship_mode": "Standard",
    "segment": "Consumer",
    "country": "US",
    "city": "Salem",
    "state": "Oregon",
    "postal_code": "97301",
    "region": "West",
    "category": "Furniture",
    "sub_category": "Chairs",
    "sales": 10,
    "quantity": 1,
    "discount": 0,
    "profit": 1,
}


def arrival(delivery_id: int) -> datetime:
    """Return the load timestamp for a delivery. Consecutive IDs are one day apart."""
    return datetime(2025, 12, 1, tzinfo=UTC) + timedelta(days=delivery_id)


def sale(delivery_id: int = 1, **values: object) -> Record:
    row = {
        "delivery_id": delivery_id,
        "report_period": NOVEMBER,
        **DEFAULT_SALE,
        **values,
    }
    decimal_columns = (
        name for name in ("sales", "discount", "profit") if row[name] is not None
    )
    return row | {name: Decimal(str(row[name])) for name in decimal_columns}


def csv_line(**overrides: object) -> str:
    return ",".join(map(str, (DEFAULT_SALE | overrides).values()))


def staged(spark: SparkSession, sales: Iterable[Record]) -> DataFrame:
    return from_records(spark, sales, STAGED_SALES.schema).coalesce(2)


def listed(
    spark: SparkSession, delivery_ids: Iterable[int], **values: object
) -> DataFrame:
    common_fields = {
        "report_period": NOVEMBER,
        "load_source": "SRC1",
        "is_full": True,
        **values,
    }
    rows = (
        {"delivery_id": n, "load_ts": arrival(n), **common_fields} for n in delivery_ids
    )
    return from_records(spark, rows, DELIVERIES.schema)


def load_sales(vault: Vault, sales: list[Record], **options: object) -> None:
    """Build the delivery metadata for the given sales and load those deliveries into the vault."""
    spark = vault.warehouse.spark
    deliveries = listed(spark, {row["delivery_id"] for row in sales})
    vault.load_deliveries(staged(spark, sales), deliveries, **options)
