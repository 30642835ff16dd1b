"""Export a vault as a star schema: dimensions with integer surrogate keys and a fact table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strongroom.model import Hub, VaultModel
from strongroom.operators.combine import union_by_name
from strongroom.operators.ranking import number_rows
from strongroom.session import run_concurrently
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.vault.tables import VaultTables

STAR_LAYER = "star"
UNKNOWN_ID = 0


def dimension_table(hub: Hub) -> Table:
    id_field = column(
        _id(hub), LongType(), f"Position in key order; {UNKNOWN_ID} stands for unknown"
    )
    return Table(
        STAR_LAYER,
        f"dim_{hub.name}",
        hub.description,
        (id_field, hub.hash_field, *hub.key),
    )


def fact_table(model: VaultModel) -> Table:
    return Table(
        STAR_LAYER, f"fact_{model.link.name}", "Totals of each link's active members"
    )


def export_star(vault: VaultTables, target: Warehouse, *measures: Column) -> DataFrame:
    """Write a dimension per hub and the ``measures`` aggregated per link; return the fact table.

    Surrogate keys change as hubs grow, so all tables are replaced in a single commit.
    """
    model = vault.model
    rows = vault.link_totals(*measures)
    measure_columns = rows.drop(model.link_hash, *model.hub_hashes).columns
    with target.transaction() as tx:
        writes = (partial(_write_dimension, tx, vault, hub) for hub in model.hubs)
        for hub, dimension in zip(
            model.hubs, run_concurrently(tx.spark, writes), strict=True
        ):
            rows = rows.join(
                dimension.select(hub.hash_key, _id(hub)), hub.hash_key, "left"
            )
        ids = (
            F.coalesce(_id(hub), F.lit(UNKNOWN_ID)).alias(_id(hub))
            for hub in model.hubs
        )
        return tx.replace(
            fact_table(model), rows.select(model.link_hash, *ids, *measure_columns)
        )


def _write_dimension(tx: Transaction, vault: VaultTables, hub: Hub) -> DataFrame:
    numbered = number_rows(vault.hub(hub), [], hub.columns, _id(hub))
    unknown_row = tx.spark.sql(f"SELECT {UNKNOWN_ID}L AS {_id(hub)}")
    return tx.replace(dimension_table(hub), union_by_name([numbered, unknown_row]))


def _id(hub: Hub) -> str:
    return f"{hub.name}_id"
