"""Member and version operations for a multi-active satellite.

Members can be arbitrarily skewed by link, so a link's members are not grouped in a single task.
Instead, they are aggregated to one summary row per version, the versioning logic runs on the
summaries, and ``join_members`` joins the results back, salted by ``sub_id`` slice. The exception is
``build_initial_history``, which requires links that are known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff, set_fingerprint
from strongroom.functions.measures import sum_columns
from strongroom.functions.times import END_OF_TIME
from strongroom.model import LOAD_COLUMNS, VaultModel
from strongroom.operators.keys import filter_and_hash_keys, link_fingerprint, with_shard
from strongroom.operators.ranking import number_rows
from strongroom.session import get_rows_per_task

# Replaces ``hash_diff`` during a shuffle. Null when the hash can be recomputed from the payload.
HASH_DIFF_OVERRIDE = "_edited_diff"


def build_members(
    df: DataFrame, model: VaultModel, *extra_columns: str, size_bound: int | None = None
) -> DataFrame:
    """Build satellite members from rows with load metadata.

    Adds the link hash, shard, ``sub_id`` and ``hash_diff``, and retains the payload, load columns
    and ``extra_columns``. Within each link and load, rows are numbered from 1 in ascending payload
    order, nulls last. Duplicate rows become separate members, and rows with a null key column are
    dropped. See ``number_rows`` for ``size_bound``.
    """
    return _add_sub_id_and_hash_diff(
        _prepare_member_rows(df, model, *extra_columns), model, size_bound
    )


def build_initial_history(df: DataFrame, model: VaultModel) -> DataFrame:
    """Build satellite history from any number of loads, for links with no existing members.

    Each link's rows must fit in a single task. They are shuffled only once, then numbered, compared
    and end-dated within that task, using the same rule as ``detect_changed_versions``.
    """
    partitioned = _prepare_member_rows(df, model).repartition(model.link_hash)
    members = _add_sub_id_and_hash_diff(
        partitioned, model, size_bound=get_rows_per_task(df.sparkSession)
    )
    partition_clause = f"PARTITION BY {model.link_hash}"
    preceding_frame = (
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
    )
    previous_fingerprint = f"last(_fingerprint) OVER ({partition_clause} ORDER BY s_load_dts {preceding_frame})"
    fingerprint = set_fingerprint(
        ["sub_id", "hash_diff"], f"OVER ({partition_clause}, s_load_dts)"
    )
    changed = (
        members.withColumn("_fingerprint", fingerprint)
        .withColumn("_is_repeat", F.expr(f"_fingerprint <=> {previous_fingerprint}"))
        .filter("NOT _is_repeat")
        .withColumn(
            "_loads", F.expr(f"collect_set(s_load_dts) OVER ({partition_clause})")
        )
        .withColumn(
            "_next", F.expr("array_min(filter(_loads, load -> load > s_load_dts))")
        )
    )
    return open_members(changed, "_next").drop(
        "_fingerprint", "_is_repeat", "_loads", "_next"
    )


def strip_hash_diff(members: DataFrame, model: VaultModel) -> DataFrame:
    """Drop the incompressible ``hash_diff`` to reduce shuffle size. See ``HASH_DIFF_OVERRIDE``."""
    is_mismatch = ~F.col("hash_diff").eqNullSafe(hash_diff(model.payload))
    override = F.when(is_mismatch, F.struct("hash_diff"))
    return members.withColumn(HASH_DIFF_OVERRIDE, override).drop("hash_diff")


def restore_hash_diff(members: DataFrame, model: VaultModel) -> DataFrame:
    """Restore the ``hash_diff`` column removed by ``strip_hash_diff``."""
    override = F.col(HASH_DIFF_OVERRIDE)
    restored = F.when(override.isNull(), hash_diff(model.payload)).otherwise(
        override["hash_diff"]
    )
    return members.withColumn("hash_diff", restored).drop(HASH_DIFF_OVERRIDE)


def _prepare_member_rows(
    df: DataFrame, model: VaultModel, *extra_columns: str
) -> DataFrame:
    hashed = with_shard(filter_and_hash_keys(df, model), model).withColumn(
        "_tag", link_fingerprint(model)
    )
    return hashed.select(
        model.link_hash, "_tag", "shard", *model.payload, *LOAD_COLUMNS, *extra_columns
    )


def _add_sub_id_and_hash_diff(
    members: DataFrame, model: VaultModel, size_bound: int | None
) -> DataFrame:
    numbered = number_rows(
        members,
        keys=[model.link_hash, "s_load_dts"],
        order=[F.asc_nulls_last(name) for name in model.payload],
        name="sub_id",
        size_bound=size_bound,
        known_by=["_tag", "s_load_dts"],
    )
    return numbered.drop("_tag").withColumns(
        {"sub_id": F.expr("CAST(sub_id AS INT)"), "hash_diff": hash_diff(model.payload)}
    )


def open_members(members: DataFrame, closed_at: str = "NULL") -> DataFrame:
    """Set validity from the load time to ``closed_at``, marking members active where it is null."""
    return members.withColumns(
        {
            "valid_from": F.col("s_load_dts"),
            "valid_to": F.expr(f"coalesce({closed_at}, {END_OF_TIME})"),
            "is_active": F.expr(f"{closed_at} IS NULL"),
        }
    )


def close_members(members: DataFrame, closed_at: str) -> DataFrame:
    """End-date and deactivate members using the SQL expression ``closed_at``, where not null."""
    return members.withColumns(
        {
            "valid_to": F.expr(f"coalesce({closed_at}, valid_to)"),
            "is_active": F.expr(f"is_active AND {closed_at} IS NULL"),
        }
    )


def get_active_members(satellite: DataFrame) -> DataFrame:
    return satellite.filter("is_active")


def sub_id_range() -> Column:
    """Return the min/max aggregate ``sub_ids``, needed to join a summary back to its members."""
    return F.expr("struct(min(sub_id) AS low, max(sub_id) AS high) AS sub_ids")


def with_slice(members: DataFrame) -> DataFrame:
    """Add a ``_slice`` column that buckets members by ``sub_id`` range.

    ``sub_id`` is unique within a version, so each slice of a version fits in a single task.
    """
    return members.withColumn(
        "_slice", F.expr(f"sub_id DIV {get_rows_per_task(members.sparkSession)}")
    )


def join_members(
    members: DataFrame, summaries: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join members to their link or version summaries, salting the join key to avoid skew.

    Each summary is replicated once per slice in its ``sub_ids`` range. Only very large links span
    more than one slice.
    """
    slice_size = get_rows_per_task(members.sparkSession)
    slices = F.expr(
        f"explode(sequence(sub_ids.low DIV {slice_size}, sub_ids.high DIV {slice_size}))"
    )
    return (
        with_slice(members)
        .join(
            summaries.withColumn("_slice", slices).drop("sub_ids"), [*on, "_slice"], how
        )
        .drop("_slice")
    )


def detect_changed_versions(
    members: DataFrame, stored: DataFrame, link_hash: str
) -> DataFrame:
    """Return incoming versions whose ``(sub_id, hash_diff)`` set differs from the previous version.

    ``members`` may contain any number of loads. A link's first load is compared with its active
    members in ``stored``; stored links absent from ``members`` are ignored. Each row contains the
    link hash, ``s_load_dts`` and ``shard``, plus:

    - ``members`` and ``sub_ids``: the version's member count and ``sub_id`` range;
    - ``closed_at``: the timestamp of the load that supersedes it, if any;
    - ``members_closed``: the member count of the version it supersedes;
    - ``stored_sub_ids`` and ``stored_shards``: the ``sub_id`` range and shards of the superseded
      version, if it comes from ``stored``.
    """
    fingerprint = set_fingerprint(["sub_id", "hash_diff"]).alias("fingerprint")
    incoming_versions = members.groupBy(link_hash, "s_load_dts", "shard").agg(
        fingerprint, sub_id_range(), F.expr("count(*) AS members")
    )
    has_shard = "shard IS NOT NULL" if "shard" in stored.columns else "false"
    active_versions = (
        get_active_members(stored)
        .join(members.select(link_hash).distinct(), link_hash, "left_semi")
        .groupBy(link_hash, "sub_id", "hash_diff")
        .agg(F.expr("count(*) AS count"), F.expr(f"count_if({has_shard}) AS placed"))
        .groupBy(link_hash)
        .agg(
            fingerprint,
            sub_id_range(),
            F.expr("sum(count) AS members"),
            *sum_columns("placed"),
        )
    )
    over_clause = f"OVER (PARTITION BY {link_hash} ORDER BY s_load_dts NULLS FIRST)"
    return (
        incoming_versions.unionByName(active_versions, allowMissingColumns=True)
        .selectExpr("*", f"fingerprint <=> lag(fingerprint) {over_clause} AS is_repeat")
        .filter("NOT is_repeat")
        .selectExpr(
            link_hash,
            "s_load_dts",
            "shard",
            "members",
            "sub_ids",
            f"lead(s_load_dts) {over_clause} AS closed_at",
            f"lag(members, 1, 0) {over_clause} AS members_closed",
            f"lag(if(s_load_dts IS NULL, sub_ids, NULL)) {over_clause} AS stored_sub_ids",
            f"lag(placed) {over_clause} AS placed",
        )
        .filter("s_load_dts IS NOT NULL")
        # A stored member is in either its link's shard or the null shard.
        .withColumn(
            "stored_shards",
            F.expr(
                "array(if(placed > 0, shard, NULL), if(placed < members_closed, NULL, shard))"
            ),
        )
        .drop("placed")
    )


def apply_versions(
    members: DataFrame, stored: DataFrame, versions: DataFrame, link_hash: str
) -> DataFrame:
    """Apply ``detect_changed_versions`` output: end-date superseded members and add new ones."""
    new_versions = versions.select(link_hash, "s_load_dts", "closed_at", "sub_ids")
    new_members = open_members(
        join_members(members, new_versions, [link_hash, "s_load_dts"]), "closed_at"
    )
    superseded_versions = versions.filter("stored_sub_ids IS NOT NULL").selectExpr(
        link_hash, "s_load_dts AS closed_at", "stored_sub_ids AS sub_ids"
    )
    existing_members = join_members(stored, superseded_versions, [link_hash], "left")
    existing_members = close_members(existing_members, "if(is_active, closed_at, NULL)")
    return existing_members.select(stored.columns).unionByName(
        new_members.select(stored.columns)
    )


def get_latest_load(satellite: DataFrame, link_hash: str) -> DataFrame:
    """Return the rows with the latest ``s_load_dts`` for each link, whether active or not."""
    latest = satellite.groupBy(link_hash).agg(
        F.expr("max(s_load_dts) AS s_load_dts"), sub_id_range()
    )
    return join_members(satellite, latest, [link_hash, "s_load_dts"], "left_semi")


def with_next_version(
    satellite: DataFrame, link_hash: str, archived: DataFrame | None = None
) -> DataFrame:
    """Add each row's ``version_no`` and ``next_from``, the start of its link's next version.

    Versions in ``archived`` are included in the calculation, but its rows are not returned.
    """
    full_history = satellite if archived is None else satellite.unionByName(archived)
    version_window = Window.partitionBy(link_hash).orderBy("valid_from")
    versions = full_history.groupBy(link_hash, "valid_from").agg(sub_id_range())
    versions = versions.select(
        "*",
        F.row_number().over(version_window).alias("version_no"),
        F.lead("valid_from").over(version_window).alias("next_from"),
    )
    return join_members(satellite, versions, [link_hash, "valid_from"])


def derive_validity_intervals(satellite: DataFrame, link_hash: str) -> DataFrame:
    """Derive contiguous, non-overlapping validity intervals per link from version start times."""
    validity = {
        "valid_to": F.expr(f"coalesce(next_from, {END_OF_TIME})"),
        "is_active": F.expr("next_from IS NULL"),
    }
    return (
        with_next_version(satellite, link_hash).withColumns(validity).drop("next_from")
    )
