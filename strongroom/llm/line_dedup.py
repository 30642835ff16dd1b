"""Boilerplate line removal with an LSM-style index of sorted runs, using only DataFrame operations.

A run is a bucketed, sorted table of line hashes and their document counts. Each new batch is
anti-joined (sort-merge) against the hashes already known to be frequent, and the remainder is
written as a level-0 run. When a level is full, its runs are compacted into one at the next level.
Write amplification is therefore logarithmic, and a hot line adds no cost once it is known.
Only the incoming batch's hashes are shuffled: runs are joined and compacted bucket by bucket.
"""

import json
import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.frames import distinct_documents, lookup_join
from strongroom.llm.sorted_runs import RunLayout
from strongroom.operators.combine import union_by_name
from strongroom.session import get_shuffle_partitions
from strongroom.sources.filesystem import FileSystem
from strongroom.sources.scratch import new_scratch_path

HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, n_docs long"
_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)")
_SETTINGS_FILE = "settings.json"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Run:
    """A sorted run of the hashes added by batches ``first`` through ``last``."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}"


class LineIndex:
    """An index in ``folder`` of each line's document frequency, exact up to ``min_docs``.

    A line is normalised to a key by trimming ASCII whitespace and lowercasing A-Z; keys shorter
    than ``min_chars`` code points are ignored. Each document must appear in only one batch. A run
    is committed once its entry file exists, so a failed batch can be retried. Compacted runs are
    no longer read, but aren't deleted.

    Reopening an index with a different ``min_docs`` or ``min_chars`` raises ``ValueError``. The
    number of ``buckets`` (default: the shuffle partition count) is also fixed at creation, so
    choose it for the final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_docs: int = 10,
        min_chars: int = 1,
        runs_per_level: int = 4,
        buckets: int | None = None,
    ):
        if min_docs < 1 or runs_per_level < 2:
            raise ValueError(
                "min_docs must be at least 1, and runs_per_level at least 2"
            )
        self._files = FileSystem(spark, folder)
        self.spark, self.folder = spark, self._files.qualified(folder)
        self.min_docs = min_docs
        self.min_chars = min_chars
        self.runs_per_level = runs_per_level
        self._layout = self._stored_layout(buckets or get_shuffle_partitions(spark))
        self._opened: dict[Run, DataFrame] = {}

    def runs(self) -> list[Run]:
        """Return the active runs (those not superseded by compaction), oldest first."""
        matches = map(_RUN_NAME.fullmatch, self._files.names(f"{self.folder}/entries"))
        committed_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index a batch of documents. Batch ids ascend from 0; replaying a batch is idempotent."""
        self.add_lines(hash_lines(distinct_documents(docs), self.min_chars), batch_id)

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch like ``add``, given the output of ``hash_lines``."""
        runs = self.runs()
        new_run = Run(0, batch_id, batch_id)
        if new_run.name not in self._files.names(f"{self.folder}/entries"):
            if batch_id <= (runs[-1].last if runs else -1):
                raise ValueError(f"batch {batch_id} doesn't follow those in the index")
            counts = lines.groupBy(HASH_COLUMNS).agg(
                F.count_distinct("doc_id").alias("n_docs")
            )
            for run in runs:
                frequent_hashes = self._read(run).filter(
                    F.col("n_docs") >= self.min_docs
                )
                counts = counts.join(
                    frequent_hashes.hint("merge"), HASH_COLUMNS, "left_anti"
                )
            self._write(new_run, counts)
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of lines seen in at least ``min_docs`` documents so far."""
        return (
            self._merged(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .select(HASH_COLUMNS)
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_lines, n_dropped`` and the ``text`` with frequent lines removed."""
        texts = distinct_documents(docs)
        return self.strip_lines(texts, hash_lines(texts, self.min_chars))

    def strip_lines(self, texts: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove frequent lines, given the outputs of ``distinct_documents`` and ``hash_lines``."""
        dropped_lines = lookup_join(lines, self.frequent(), HASH_COLUMNS, "doc_id")
        dropped_line_numbers = F.sort_array(F.collect_set("line_no")).alias("gaps")
        dropped_lines = dropped_lines.groupBy("doc_id").agg(dropped_line_numbers)
        split_docs = texts.join(dropped_lines, "doc_id", "left").selectExpr(
            "doc_id", r"split(text, '\n') AS lines", "coalesce(gaps, array()) AS gaps"
        )
        slice_start_sql = "if(i = 0, 0, gaps[i - 1] + 1)"
        retained_slices_sql = f"""transform(array_append(gaps, size(lines)),
            (gap, i) -> slice(lines, {slice_start_sql} + 1, gap - {slice_start_sql}))"""
        return split_docs.select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            F.size("gaps").cast("long").alias("n_dropped"),
            F.array_join(F.flatten(F.expr(retained_slices_sql)), "\n").alias("text"),
        )

    def _compact(self) -> None:
        while True:
            latest = self.runs()[-self.runs_per_level :]
            if len(latest) < self.runs_per_level or latest[0].level != latest[-1].level:
                return
            compacted_run = Run(latest[0].level + 1, latest[0].first, latest[-1].last)
            self._write(compacted_run, self._merged(latest))

    def _merged(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self.spark.read.schema(_RUN_SCHEMA).parquet()
        # The no-op filter forces a row-based union. In Spark 4.1, a union of plain columnar scans
        # incorrectly reports that it preserves bucketing, which would produce partial sums.
        counts = union_by_name(self._read(run).filter("n_docs > 0") for run in runs)
        return counts.groupBy(HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _read(self, run: Run) -> DataFrame:
        if run not in self._opened:
            table_path = self._files.read_text(f"{self.folder}/entries/{run.name}")
            self._opened[run] = self._layout.read(
                self.spark, f"{self.folder}/{table_path}"
            )
        return self._opened[run]

    def _write(self, run: Run, counts: DataFrame) -> None:
        table_path = f"runs/{run.name}-{uuid4().hex}"
        self._layout.write(counts, f"{self.folder}/{table_path}")
        self._files.create_whole(f"{self.folder}/entries", run.name, table_path)

    def _stored_layout(self, buckets: int) -> RunLayout:
        thresholds = {"min_docs": self.min_docs, "min_chars": self.min_chars}
        if _SETTINGS_FILE not in self._files.names(self.folder):
            settings_json = json.dumps({"rule": thresholds, "buckets": buckets})
            self._files.create_whole(self.folder, _SETTINGS_FILE, settings_json)
        settings = json.loads(self._files.read_text(f"{self.folder}/{_SETTINGS_FILE}"))
        if settings["rule"] != thresholds:
            raise ValueError(
                f"the index in {self.folder} was made with {settings['rule']}"
            )
        return RunLayout(_RUN_SCHEMA, HASH_COLUMNS, settings["buckets"])


def hash_lines(texts: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``doc_id``, a zero-based ``line_no`` and a 128-bit hash of each normalised line."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.length("line") == F.octet_length("line")
    key = F.when(is_ascii, F.lower("line")).otherwise(
        F.translate("line", upper, upper.lower())
    )
    keyed_lines = lines.filter(F.length("line") >= min_chars).withColumn("key", key)
    return keyed_lines.selectExpr(
        "doc_id",
        "line_no",
        "xxhash64(1, key) AS hash_high",
        "xxhash64(2, key) AS hash_low",
    )


def drop_frequent_lines(
    docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose normalised key occurs in at least ``min_docs`` documents.

    All documents are indexed before any line is removed, so the number of indexing ``batches``
    doesn't affect the result. Returns ``doc_id, n_lines, n_dropped, text``. Null or empty text is
    treated as one empty line, and a line repeated within a document counts once.

    Rows with a null id are skipped, and duplicate ids are deduplicated by keeping the maximum
    text. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = distinct_documents(docs)
    scratch_path = new_scratch_path(spark, "lines")
    lines = hash_lines(texts, min_chars).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    )
    lines.write.partitionBy("batch").parquet(f"{scratch_path}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{scratch_path}/lines")

    index = LineIndex(
        spark, f"{scratch_path}/index", min_docs=min_docs, min_chars=min_chars
    )
    for batch_id in range(batches):
        index.add_lines(lines.filter(F.col("batch") == batch_id), batch_id)
    return index.strip_lines(texts, lines.drop("batch"))
