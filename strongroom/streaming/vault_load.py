"""Streaming jobs that load deliveries into a vault and emit new links."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.errors import ArrivalError
from strongroom.model import CONTROL_LAYER, LOAD_FIELDS, VaultModel
from strongroom.operators.keys import (
    get_rows_to_insert,
    filter_and_hash_keys,
    with_shard,
)
from strongroom.sources.records import partition_values
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.streaming.sink import (
    is_first_attempt,
    start_foreach_batch,
    start_transactional_stream,
)
from strongroom.vault.intake import get_target_shards
from strongroom.vault.loader import BadKeys, Vault
from strongroom.vault.merge import repartition_by_shard
from strongroom.vault.tables import VaultTables


def stream_deliveries(
    staged: DataFrame,
    deliveries: Callable[[], DataFrame],
    vault: Vault,
    bad_keys: BadKeys = BadKeys.REJECT_DELIVERY,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of deliveries, which must arrive complete and in ``load_ts`` order.

    A batch may contain several deliveries. Each is loaded separately, and the load log makes
    replays idempotent. ``deliveries`` returns the current delivery list. Rows from an unlisted
    delivery fail the query and are reprocessed on restart.
    """
    stream_name = f"load_{vault.model.link.name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_ids = partition_values(batch_df, "delivery_id")
        deliveries_df = deliveries().filter(F.col("delivery_id").isin(delivery_ids))
        # Only a replay of an already validated batch may have its deliveries in the load log.
        with vault.warehouse.transaction() as tx:
            if is_first_attempt(tx, stream_name, batch_id):
                _validate_arrivals(delivery_ids, deliveries_df, vault.log())
        vault.load_deliveries(batch_df, deliveries_df, bad_keys)

    return start_foreach_batch(
        staged, vault.warehouse, stream_name, process_batch, every
    )


def _validate_arrivals(
    delivery_ids: list[int], deliveries_df: DataFrame, log_df: DataFrame
) -> None:
    if unlisted_ids := set(delivery_ids) - {
        row.delivery_id for row in deliveries_df.collect()
    }:
        raise ArrivalError(f"delivery {min(unlisted_ids)} is not listed")
    if existing_load := log_df.filter(F.col("load_id").isin(delivery_ids)).first():
        raise ArrivalError(f"delivery {existing_load.load_id} did not arrive whole")


def new_links_table(model: VaultModel) -> Table:
    link = model.link_table
    columns = [field for field in link.columns if field not in LOAD_FIELDS]
    return replace(
        link,
        layer=CONTROL_LAYER,
        name=f"new_{link.name}",
        description="Key combinations that were streamed and that the link lacked",
        columns=(*columns, *(model.shard_by.key if model.shard_by else ())),
    )


def stream_new_links(
    staged: DataFrame,
    read_vault: Callable[[], VaultTables],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each streamed link hash missing from the vault to ``new_links_table`` exactly once.

    ``read_vault`` returns the current vault tables. Each batch is deduplicated against the vault
    and the output table, reading only the affected shards. Stateful streaming deduplication would
    retain the same hashes indefinitely and shuffle every row of a hot link key to one task.
    """
    model = read_vault().model
    table = new_links_table(model)
    link_hash = model.link_hash

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        shards = get_target_shards(batch_df, model)
        keys_df = with_shard(
            filter_and_hash_keys(batch_df.select(model.key_columns).distinct(), model),
            model,
        )
        vault_links_df = read_vault().in_shards(shards).link
        emitted_df = tx.read(table, shards)
        existing_hashes_df = vault_links_df.select(link_hash).union(
            emitted_df.select(link_hash)
        )
        new_links_df = get_rows_to_insert(
            keys_df.select(table.schema.names), existing_hashes_df, link_hash, link_hash
        )
        tx.append(table, repartition_by_shard(new_links_df, shards))

    return start_transactional_stream(
        staged, warehouse, table.name, process_batch, every
    )
