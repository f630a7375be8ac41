"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return documents. Each result is checkpointed before the next stage reads it, so
losing an executor only requires recomputing part of one stage.

Null and empty texts pass the toxicity filter but fail the quality rules. Very long texts are
processed in full and split only for packing. Deduplication keeps the lowest ID among identical
texts; rows that share an ID are kept or dropped together. A null source is mixed like any other
source. Extra columns are passed through to the last stage regardless of their names, and an empty
corpus produces an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cartwheel.llm.corpus import default_tokenizer, read_table, training_labels
from cartwheel.llm.frames import checkpoint_result
from cartwheel.llm.jaccard_join import drop_near_duplicates
from cartwheel.llm.mixing import compute_balanced_weights, select_mix_documents
from cartwheel.llm.packing import pack_pieces
from cartwheel.llm.rule_ledger import filter_by_policy
from cartwheel.llm.tokens import tokenize_into_pieces
from cartwheel.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        ),
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule in the default quality policy."""
    return filter_by_policy(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents from the schedule prefix in which every source meets its target weight."""
    return select_mix_documents(docs, compute_balanced_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs, their checksum and its position in a packed sequence."""
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
