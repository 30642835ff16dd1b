"""Readers for job inputs: the ``NAME.parquet`` tables in a corpus directory, and the tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm.piece_model import PieceModel
from strongroom.session import configure

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.read(os.path.join(model_dir, PIECE_MODEL_FILE))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
