"""Jobs that apply each operator to a full corpus table, replacing long values with digests.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as ``NAME.parquet``. Digests allow runs to be compared without storing another
copy of the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.chat import format_conversations, parse_and_digest, with_text_parts
from strongroom.llm.decontamination import detect_contamination
from strongroom.llm.exact_dedup import find_exact_duplicates
from strongroom.llm.html_text import extract_text
from strongroom.llm.inputs import read_piece_model, read_table, read_trusted_ids
from strongroom.llm.line_dedup import drop_frequent_lines
from strongroom.llm.pieces import encode_documents
from strongroom.llm.quality import score_quality
from strongroom.llm.simhash import find_near_duplicates
from strongroom.llm.substring_dedup import remove_repeated_substrings
from strongroom.llm.toxicity import ToxicityModel


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training.

    Labels provide only the positive examples and the class prior. Training uses no labelled
    negative examples.
    """
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    prior = labels_df.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = ToxicityModel.train(
        docs_df.filter(~is_held_out), labels_df.filter("toxic = 1"), prior
    )
    scores_df = model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score"
    )
    return scores_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    texts_df = extract_text(
        read_table(spark, data_dir, "pages"), keep=("page_id", "url")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items."""
    docs_df = read_table(spark, data_dir, "documents")
    overlap_df = detect_contamination(docs_df, read_table(spark, data_dir, "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and decode it again."""
    docs_df = read_table(spark, data_dir, "documents")
    model = read_piece_model(tokenizer_dir)
    return encode_documents(
        docs_df, model, outputs=("packed_ids", "decoded")
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass/fail flag under a trigram model of trusted text."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 100-byte substrings."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that appear in ten or more documents."""
    return drop_frequent_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def chat_round_trip(conversations_df: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, then parse them back and hash the result."""
    return parse_and_digest(format_conversations(with_text_parts(conversations_df)))
