"""The retail Data Vault model and its supporting table definitions."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strongroom.model import (
    LOAD_COLUMNS,
    Hub,
    HubSatellite,
    Link,
    Satellite,
    VaultModel,
)
from strongroom.sources.table import Table, column

STAGING_LAYER = "stg"
MART_LAYER = "cdm"
DEFAULT_SOURCE = "SRC1"

MONEY = DecimalType(16, 4)
MAX_TEXT_LENGTH = 100


def _text_column(name: str, comment: str) -> StructField:
    return column(name, StringType(), comment, MAX_TEXT_LENGTH)


# Schema of the source CSV files, in column order.
CSV_SCHEMA = StructType(
    [
        _text_column("ship_mode", "Delivery class"),
        _text_column("segment", "Customer segment"),
        _text_column("country", "Country of the store"),
        _text_column("city", "City of the store"),
        _text_column("state", "State of the store"),
        _text_column("postal_code", "Postal code of the store, with its leading zeros"),
        _text_column("region", "Region of the store"),
        _text_column("category", "Product category"),
        _text_column("sub_category", "Product sub-category"),
        column("sales", MONEY, "Amount of the sale, net of discount"),
        column("quantity", IntegerType(), "Units sold; negative for returns"),
        column("discount", DecimalType(4, 2), "Discount as a share of the list price"),
        column("profit", MONEY, "Profit, or loss if negative"),
    ]
)
REPORT_PERIOD = column("report_period", DateType(), "First day of the reported month")
DELIVERY_ID = column(
    "delivery_id", LongType(), "The export or reload that brought the row"
)
FILE_ID = column("file_id", LongType(), "The delivered file")
LINE_NO = column("line_no", LongType(), "Line within the file, from 1")
RAW_LINE = column("raw_line", StringType(), "The line as it was delivered")


def csv_fields(*names: str) -> tuple[StructField, ...]:
    return tuple(CSV_SCHEMA[name] for name in names)


LOCATION = Hub(
    "location",
    "Places of stores",
    csv_fields("country", "region", "state", "city", "postal_code"),
)
PRODUCT = Hub(
    "product_category", "Kinds of product", csv_fields("category", "sub_category")
)
SEGMENT = Hub("segment", "Customer segments", csv_fields("segment"))
SHIP_MODE = Hub("ship_mode", "Delivery classes", csv_fields("ship_mode"))
CALENDAR = Hub("calendar", "Reported months", (REPORT_PERIOD,))

STORE_DETAILS = HubSatellite(
    "location_details",
    "Versions of what the store register says of each location",
    LOCATION,
    (
        column("store_name", StringType(), "Name of the store"),
        column("store_format", StringType(), "Kind of store"),
        column("floor_area", DecimalType(8, 1), "Sales floor in square metres"),
        column("opened_on", DateType(), "Day of opening"),
    ),
)

RETAIL = VaultModel(
    link=Link(
        "sales_agg",
        "Combinations of store, product, segment, ship mode and month that had sales",
        (LOCATION, PRODUCT, SEGMENT, SHIP_MODE, CALENDAR),
    ),
    satellite=Satellite(
        "sales_agg_metrics",
        "Versions of the sales of a link; all members of its current version are active",
        csv_fields("sales", "quantity", "discount", "profit"),
    ),
    shard_by=CALENDAR,
    hub_satellites=(STORE_DETAILS,),
)

SALES_COLUMNS = [*CSV_SCHEMA.names, REPORT_PERIOD.name]
SATELLITE_COLUMNS = [
    *RETAIL.member_key,
    *RETAIL.payload,
    "hash_diff",
    "valid_to",
    "is_active",
    *LOAD_COLUMNS,
]

STAGED_SALES = Table(
    STAGING_LAYER,
    "stg_agg_sales",
    "Typed rows of the delivered sales; equal rows are separate sales",
    (DELIVERY_ID, *CSV_SCHEMA, REPORT_PERIOD),
)
DELIVERIES = Table(
    STAGING_LAYER,
    "deliveries",
    "Monthly exports and reloads that have arrived in full",
    (
        DELIVERY_ID,
        REPORT_PERIOD,
        column("load_source", StringType(), "The sending system"),
        column(
            "is_full",
            BooleanType(),
            "Whether it holds the whole month or only some stores",
        ),
        column(
            "extracted_at", TimestampType(), "When the sender exported it, if known"
        ),
        column(
            "load_ts",
            TimestampType(),
            "Its arrival, which loads stamp on its rows; unique",
        ),
    ),
)
PAST_SALES = replace(
    STAGED_SALES,
    name="past_agg_sales",
    description="What was kept of the loaded deliveries' rows",
)
PAST_DELIVERIES = replace(
    DELIVERIES,
    name="past_deliveries",
    description="The deliveries behind an imported vault",
)
STORE_RECORDS = Table(
    STAGING_LAYER,
    "store_records",
    "Exports of the store register; the records with one load_ts are one export",
    (
        column(
            "record_id", LongType(), "Within an export, the greater is the later edit"
        ),
        DELIVERIES.schema["load_ts"],
        DELIVERIES.schema["load_source"],
        *LOCATION.key,
        *STORE_DETAILS.attributes,
    ),
)
DELIVERY_LINES = Table(
    STAGING_LAYER,
    "delivery_lines",
    "Lines of delivered CSV files",
    (FILE_ID, LINE_NO, DELIVERY_ID, RAW_LINE),
)
SNAPSHOT_TIMES = Table(
    STAGING_LAYER,
    "snapshot_times",
    "Instants at which auditors read the vault",
    (
        column("snapshot_id", LongType(), "The snapshot"),
        column("as_of", TimestampType(), "The instant asked about"),
    ),
)
KEY_REQUESTS = Table(
    STAGING_LAYER,
    "key_requests",
    "Analysts' lookups of business keys",
    (
        column("request_id", LongType(), "The request"),
        column("hub_name", StringType(), "The hub that the key belongs to"),
        column(
            "key_values", ArrayType(StringType()), "The key's values in order, as text"
        ),
        column("as_of", TimestampType(), "The instant asked about"),
    ),
)
