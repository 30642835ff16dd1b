"""Warehouse maintenance: small-file compaction and detection of unreferenced files."""

from collections import Counter

from strongroom.sources.layout import repartition_for_write
from strongroom.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, min_writes: int = 2) -> list[str]:
    """Compact partitions made up of at least ``min_writes`` writes, in a single commit.

    The data is unchanged. Output files are evenly sized and sorted by the table's first column
    (the hash key in vault tables), so lookups can skip row groups. Returns the names of the
    compacted tables.
    """
    compacted = []
    with warehouse.transaction() as tx:
        for table in tx.before.declarations():
            write_counts = Counter(tx.before.tables[table.name].folders.values())
            if fragmented := [
                value for value, count in write_counts.items() if count >= min_writes
            ]:
                partition_cols = [table.partition_by] if table.partition_by else []
                df = repartition_for_write(tx.read(table, fragmented), *partition_cols)
                tx.replace(
                    table,
                    df.sortWithinPartitions(*partition_cols, df.columns[0]),
                    fragmented,
                )
                compacted.append(table.name)
    return compacted


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List the write and partition directories that the current snapshot no longer references.

    Deletion is left to the operator, since it is only safe when no writers or readers of older
    commits are running.
    """
    snapshot = warehouse.snapshot()
    unreferenced = []
    for table in snapshot.declarations():
        location = snapshot.location(table)
        referenced = snapshot.tables[table.name].folders
        referenced_writes = {folder.partition("/")[0] for folder in referenced}
        for write_dir in warehouse.files.names(location):
            folders = [write_dir]
            if table.partition_by and write_dir in referenced_writes:
                partitions = warehouse.files.names(f"{location}/{write_dir}")
                folders = [f"{write_dir}/{name}" for name in partitions]
            unreferenced += [
                f"{location}/{folder}" for folder in folders if folder not in referenced
            ]
    return unreferenced
