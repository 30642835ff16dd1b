"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from strongroom.session import configure
from strongroom.sources.table import Table
from strongroom.sources.views import refresh_views
from strongroom.sources.warehouse import Transaction, Warehouse


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using the table's schema.

    ``options`` are passed to Spark's file source. Use ``maxBytesPerTrigger`` to process a backlog
    in smaller batches.
    """
    reader = configure(spark).readStream.schema(table.schema)
    return reader.options(recursiveFileLookup=True, **options).parquet(landing_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each batch, resuming from the checkpoint for ``stream_name``.

    ``every`` is the processing-time trigger interval, such as ``"5 minutes"``. Without one, the
    query processes all available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure(batch_df.sparkSession)
        batch_handler(batch_df, batch_id)
        refresh_views(warehouse)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_transactional_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
    catch_up: Callable[[Transaction], None] | None = None,
) -> StreamingQuery:
    """Start a query like ``start_foreach_batch``, writing each batch in one transaction.

    The batch ID is committed with the data, so replayed batches are skipped.
    ``catch_up`` handles deferred work that can become ready without new rows. It runs at startup
    and whenever Spark reports the query as idle.
    """
    write_lock = Lock()

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with write_lock, warehouse.transaction() as tx:
            if is_first_attempt(tx, stream_name, batch_id):
                write_batch(tx, batch_df)

    def run_catch_up() -> None:
        with write_lock, warehouse.transaction() as tx:
            catch_up(tx)
        refresh_views(warehouse)

    if catch_up:
        run_catch_up()
    query = start_foreach_batch(
        stream_df, warehouse, stream_name, write_idempotently, every
    )
    if catch_up and every:
        stream_df.sparkSession.streams.addListener(
            _IdleListener(stream_df.sparkSession, query, run_catch_up)
        )
    return query


class _IdleListener(StreamingQueryListener):
    def __init__(
        self, spark: SparkSession, query: StreamingQuery, action: Callable[[], None]
    ):
        self._streams = spark.streams
        self._run_id = query.runId
        self._action = action

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._action()

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._streams.removeListener(self)


def is_first_attempt(tx: Transaction, stream_name: str, batch_id: int) -> bool:
    """Record the batch ID in ``tx`` and return True if the batch has not been committed before."""
    marker_key = f"stream_{stream_name}"
    last_batch_id = tx.marks.get(marker_key, -1)
    tx.marks[marker_key] = max(last_batch_id, batch_id)
    return batch_id > last_batch_id
