"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last filters rows and preserves all
input columns, regardless of their names. Every stage drops rows with a null ``doc_id``; the first
also drops null and empty texts, and the second drops duplicate rows. Long texts are never
truncated, ties are broken by the lowest ID, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm.decontamination import detect_contamination
from strongroom.llm.exact_dedup import drop_exact_duplicates
from strongroom.llm.frames import checkpoint_and_release, exclude_documents
from strongroom.llm.inputs import read_piece_model, read_table, read_trusted_ids
from strongroom.llm.pieces import encode_documents
from strongroom.llm.quality import score_quality
from strongroom.llm.simhash import find_near_duplicates
from strongroom.sources.scratch import materialize_and_clean_up


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on trusted documents."""
    rejected_df = materialize_and_clean_up(
        spark,
        lambda: score_quality(docs, read_trusted_ids(spark, sf_dir)).filter(
            "NOT accepted"
        ),
    )
    return exclude_documents(docs, rejected_df)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 2) and keep the first of each cluster."""
    clusters_df = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return exclude_documents(docs, clusters_df.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    contamination_df = detect_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece IDs, with SHA-256 digests of the IDs and decoded text."""
    encoded_df = encode_documents(
        docs, read_piece_model(), outputs=("ids", "packed_ids", "decoded")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


STAGES = [
    ("quality", keep_fluent),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir))
    return docs
