"""Compute hash keys for staged rows and find new rows to insert into hubs and links."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.display import as_hex
from strongroom.functions.hashing import concat_business_key
from strongroom.model import LOAD_COLUMNS, Hub, VaultModel
from strongroom.operators.combine import union_by_name
from strongroom.operators.ranking import first_per_key

# Identifies a business key in a DataFrame that holds keys from multiple hubs.
HUB_KEY = ["hub_name", "hub_hash"]


def has_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def with_hex_keys(df: DataFrame, model: VaultModel) -> DataFrame:
    """Add the hub hashes and link hash as hex strings. A hash is null if any input is null."""
    hub_hashes = {
        hub.hash_key: model.hashing.key_hex(hub.columns) for hub in model.hubs
    }
    link_hash = model.hashing.link_hex(model.hub_hashes)
    return df.withColumns(hub_hashes).withColumn(model.link_hash, link_hash)


def with_hash_keys(df: DataFrame, model: VaultModel) -> DataFrame:
    """Add the hashes from ``with_hex_keys`` in the binary form stored in the vault."""
    binary_keys = {
        name: F.expr(f"unhex({name})") for name in (*model.hub_hashes, model.link_hash)
    }
    return with_hex_keys(df, model).withColumns(binary_keys)


def filter_and_hash_keys(df: DataFrame, model: VaultModel) -> DataFrame:
    """Drop rows with a null key column and add hash keys."""
    hashed = with_hash_keys(df.filter(~has_null(model.key_columns)), model)
    # Make the hash non-nullable so Spark doesn't recompute it for a null check before joins.
    return hashed.withColumn(
        model.link_hash, F.expr(f"coalesce({model.link_hash}, X'')")
    )


def link_fingerprint(model: VaultModel) -> Column:
    """Return a 64-bit hash shared by all rows of a link, at a tenth of the link hash's cost."""
    return F.xxhash64(*(concat_business_key(hub.columns) for hub in model.hubs))


def with_shard(df: DataFrame, model: VaultModel) -> DataFrame:
    """Add the ``shard`` partition column for link and satellite rows. Requires hub hashes."""
    shard = (
        as_hex(model.shard_by.hash_key)
        if model.shard_by
        else F.lit(None).cast("string")
    )
    return df.withColumn("shard", shard)


def with_expected_link_hash(link: DataFrame, model: VaultModel, name: str) -> DataFrame:
    """Add the link hash recomputed from each row's binary hub hashes."""
    hex_columns = {
        f"_hex_{hub_hash}": as_hex(hub_hash) for hub_hash in model.hub_hashes
    }
    expected = F.unhex(model.hashing.link_hex(list(hex_columns)))
    return link.withColumns(hex_columns).withColumn(name, expected).drop(*hex_columns)


def explode_hub_references(
    link: DataFrame, model: VaultModel, *columns: str
) -> DataFrame:
    """Unpivot each link row into one row per hub, with its ``HUB_KEY`` and the given columns."""
    pairs = ", ".join(f"'{hub.name}', {hub.hash_key}" for hub in model.hubs)
    return link.selectExpr(
        f"stack({len(model.hubs)}, {pairs}) AS (hub_name, hub_hash)", *columns
    )


def get_rows_to_insert(
    incoming: DataFrame, existing: DataFrame, key: str, *order: str
) -> DataFrame:
    """Return the first incoming row for each key not in ``existing`` (insert-if-absent)."""
    return first_per_key(incoming, [key], *order).join(
        existing.select(key), key, "left_anti"
    )


def key_combinations(df: DataFrame, model: VaultModel) -> DataFrame:
    """Return distinct non-null key combinations with their earliest load timestamp per source.

    ``df`` must have the load columns. To keep rows narrow, composite keys are represented by their
    hash and single-column keys by their value.
    """
    keys = [
        (
            _hub_hash(model, hub).alias(hub.hash_key)
            if hub in model.composite_hubs
            else hub.columns[0]
        )
        for hub in model.hubs
    ]
    valid_df = df.filter(~has_null(model.key_columns))
    return valid_df.groupBy(*keys, "s_load_source").agg(_earliest_load())


def with_combination_hashes(combinations: DataFrame, model: VaultModel) -> DataFrame:
    """Add the link hash and all hub hashes to the output of ``key_combinations``."""
    hashed = combinations.withColumn(model.link_hash, _combination_hash(model))
    return _with_remaining_hub_hashes(hashed, model)


def get_new_link_rows(
    combinations: DataFrame, existing: DataFrame, model: VaultModel
) -> DataFrame:
    """Return the earliest row for each link hash in ``key_combinations`` that isn't yet stored.

    Hashes don't compress, so rows are repartitioned by the link hash expression and the hash
    columns are added after the shuffle.
    """
    link_hash = _combination_hash(model)
    incoming = combinations.repartition(link_hash).withColumn(
        model.link_hash, link_hash
    )
    new_rows = get_rows_to_insert(incoming, existing, model.link_hash, "s_load_dts")
    hashed = _with_remaining_hub_hashes(new_rows, model)
    return hashed.select(model.link_hash, *model.hub_hashes, *LOAD_COLUMNS)


def get_incoming_keys(
    df: DataFrame, model: VaultModel, hubs: Sequence[Hub]
) -> DataFrame:
    """Return each hub's distinct business keys with their earliest load timestamp per source.

    ``df`` must have the load columns. All hubs share one scan and one shuffle, and keys are hashed
    after grouping. Each output row has ``HUB_KEY``, the load columns and every hub's key columns,
    with those of other hubs set to null. Keys containing a null are excluded.
    """
    key_columns = [name for hub in hubs for name in hub.columns]
    grouping_sets = [[*hub.columns, "s_load_source"] for hub in hubs]
    keys = df.groupingSets(grouping_sets, *key_columns, "s_load_source").agg(
        _earliest_load()
    )
    cases = " ".join(
        f"WHEN `{hub.columns[0]}` IS NOT NULL THEN '{hub.name}'" for hub in hubs
    )
    hub_hash = F.unhex(
        F.coalesce(*(model.hashing.key_hex(hub.columns) for hub in hubs))
    )
    hashed = keys.withColumns(
        {"hub_name": F.expr(f"CASE {cases} END"), "hub_hash": hub_hash}
    )
    return hashed.filter("hub_hash IS NOT NULL")


def get_existing_keys(hubs: Mapping[Hub, DataFrame]) -> DataFrame:
    """Union multiple hubs into a DataFrame with the same columns as ``get_incoming_keys``."""
    return union_by_name(
        df.selectExpr(
            f"'{hub.name}' AS hub_name",
            f"{hub.hash_key} AS hub_hash",
            *hub.columns,
            *LOAD_COLUMNS,
        )
        for hub, df in hubs.items()
    )


def get_new_keys(
    df: DataFrame, model: VaultModel, hubs: Mapping[Hub, DataFrame]
) -> DataFrame:
    """Return keys from ``get_incoming_keys`` that aren't in ``hubs``, each from its earliest load.

    For each hash, the stored key takes precedence. If there is none, the smallest key in the
    earliest load is flagged ``is_new`` and gets a hub row. Any other key is a hash collision and
    is not inserted; it is reported as the string array ``dropped_key``, alongside ``kept_key``.
    """
    key_columns = [name for hub in hubs for name in hub.columns]
    incoming = get_incoming_keys(df, model, list(hubs)).selectExpr(
        "*", "false AS is_stored"
    )
    candidates = incoming.unionByName(
        get_existing_keys(hubs).selectExpr("*", "true AS is_stored")
    )

    order_sql = ", ".join(["is_stored DESC", "s_load_dts", *key_columns])
    window_sql = f"OVER (PARTITION BY hub_name, hub_hash ORDER BY {order_sql})"
    ranked = candidates.selectExpr(
        "* EXCEPT (is_stored)",
        f"row_number() {window_sql} = 1 AND NOT is_stored AS is_new",
        f"{_string_array_sql([f'first({name}) {window_sql}' for name in key_columns])} AS kept_key",
    )
    resolved = ranked.withColumn("dropped_key", F.expr(_string_array_sql(key_columns)))
    new_or_colliding = resolved.filter("is_new OR dropped_key != kept_key")
    report_columns = {
        name: F.expr(f"if(is_new, NULL, {name})")
        for name in ("dropped_key", "kept_key")
    }
    return first_per_key(
        new_or_colliding, [*HUB_KEY, "dropped_key"], "s_load_dts"
    ).withColumns(report_columns)


def _string_array_sql(values: Sequence[str]) -> str:
    return f"array_compact(array({', '.join(f'string({value})' for value in values)}))"


def _hub_hash(model: VaultModel, hub: Hub) -> Column:
    return F.unhex(model.hashing.key_hex(hub.columns))


def _combination_hash(model: VaultModel) -> Column:
    precomputed = {hub: f"lower(hex({hub.hash_key}))" for hub in model.composite_hubs}
    hex_exprs = [
        precomputed.get(hub, model.hashing.key_sql(hub.columns)) for hub in model.hubs
    ]
    return F.unhex(F.expr(model.hashing.joined_sql(hex_exprs)))


def _with_remaining_hub_hashes(combinations: DataFrame, model: VaultModel) -> DataFrame:
    unhashed_hubs = [hub for hub in model.hubs if hub not in model.composite_hubs]
    return combinations.withColumns(
        {hub.hash_key: _hub_hash(model, hub) for hub in unhashed_hubs}
    )


def _earliest_load() -> Column:
    return F.min("s_load_dts").alias("s_load_dts")
