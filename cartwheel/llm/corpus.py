"""Input readers and train/holdout splits for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartwheel.sources.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet: documents, labels, pages or embeddings."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out for classifier evaluation."""
    return in_fold(3, 1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~label_is_held_out())


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
