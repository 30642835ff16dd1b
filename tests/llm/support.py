"""Helpers for building small document DataFrames. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.frames import BROADCAST_ROWS

# Disable size-based broadcasts so that small tables get the same query plans as large ones.
NO_BROADCAST_CONF = {BROADCAST_ROWS: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\n\x0b\x0c\r",
    -5: "\x00",
    -4: "İSTANBUL ÀÉ ǅ \xa0 \x85 \U0001f31f \U0010ffff",
    -3: "one",
    -2: "\n\n",
    2**63 - 1: "x" * 30_000,
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """n_chars digest keep_id kept fingerprint component_id score lines line key batch start
    data spans n_words shingle salt _salt ids perplexity accepted is_positive row count
    size""".split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 300) -> str:
    """Generate random text with roughly Zipfian word frequencies."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(f"w{rank:x}" for rank in ranks)


def documents(spark: SparkSession, texts: dict, id_col: str = "doc_id") -> DataFrame:
    columns = {
        id_col: pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_dirty_docs(spark: SparkSession, texts: dict) -> DataFrame:
    """Build documents with exact and null-text duplicates, a null id and conflicting columns."""
    dirty_texts = (
        dict(list(texts.items())[::3])
        | dict.fromkeys(list(texts)[5::6])
        | {None: "no id"}
    )
    df = documents(spark, texts).union(documents(spark, dirty_texts).coalesce(1))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))


def read_texts(
    input_dir: str, table: str = "documents", id_col: str = "doc_id"
) -> dict:
    columns = pq.read_table(f"{input_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[id_col], columns["text"], strict=True))


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts().max() / len(partition_ids)
