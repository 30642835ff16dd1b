"""A second vault for order lines. It only declares a model and reuses the retail vault's loaders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from strongroom.functions.display import format_for_display
from strongroom.model import Hub, Link, Satellite, VaultModel
from strongroom.plans.loads import FIRST_LOAD
from strongroom.plans.workspace import get_or_create_output_vault
from strongroom.retail.model import DEFAULT_SOURCE, STAGING_LAYER
from strongroom.sources.dataset import Dataset
from strongroom.sources.table import Table, column
from strongroom.vault.audit import build_row_inventory
from strongroom.vault.loader import BadKeys

LINE_ITEMS = Table(STAGING_LAYER, "lineitem", "Lines of customers' orders")

ORDER_LINES = VaultModel(
    link=Link(
        "order_line",
        "Parts that suppliers provided for orders",
        (
            Hub("order", "Orders", (column("l_orderkey", LongType(), "Order number"),)),
            Hub("part", "Parts", (column("l_partkey", LongType(), "Part number"),)),
            Hub(
                "supplier",
                "Suppliers",
                (column("l_suppkey", LongType(), "Supplier number"),),
            ),
        ),
    ),
    satellite=Satellite(
        "order_line",
        "The lines on which an order has a supplier's part",
        (
            column("l_linenumber", IntegerType(), "Line within the order"),
            column("l_shipdate", DateType(), "Day of shipping"),
            column("l_returnflag", StringType(), "Whether the goods came back"),
            column("l_linestatus", StringType(), "Whether the line is fulfilled"),
        ),
    ),
)


def vault_load_second_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ts: datetime = FIRST_LOAD,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Load the order lines into a new vault with three large hubs.

    The loader validates the lines against ``ORDER_LINES``, quarantines those with a null key, and
    writes the five tables in one commit. Returns an inventory of every row in those tables.
    """
    lines_df = Dataset(spark, data_dir).read(LINE_ITEMS)
    lines_df = lines_df.withColumn("l_shipdate", F.to_date("l_shipdate"))
    vault = get_or_create_output_vault(spark, output_dir, ORDER_LINES)
    vault.load(lines_df, load_ts, source, BadKeys.SET_ASIDE)
    return format_for_display(
        build_row_inventory(vault.tables()),
        "table_name",
        "hash_key",
        "sub_id",
        "hash_diff",
    )
