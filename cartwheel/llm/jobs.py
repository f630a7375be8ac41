"""Corpus processing jobs. Each reads its input tables from a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartwheel.llm import mixing, quality_model, rule_ledger, toxicity
from cartwheel.llm.capture_index import build_index
from cartwheel.llm.corpus import (
    default_tokenizer,
    in_fold,
    label_is_held_out,
    read_table,
    training_labels,
)
from cartwheel.llm.frames import checkpoint
from cartwheel.llm.jaccard_join import MIN_PERCENT, SHINGLE_WORDS, JaccardJoin
from cartwheel.llm.language_model import score_texts
from cartwheel.llm.licenses import MIN_COVERAGE, LicenseIndex, scan_licenses
from cartwheel.llm.neighbours import VectorIndex
from cartwheel.llm.packing import pack_pieces
from cartwheel.llm.tokens import SEQUENCE_TOKENS, tokenize_into_pieces
from cartwheel.llm.warc import read_archives, write_archives
from cartwheel.sources.files import Files
from cartwheel.sources.workspace import allocate_work_dir

_Model = TypeVar("_Model", toxicity.ToxicityModel, quality_model.AdditiveModel)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_rows: int = toxicity.MAX_TRAINING_ROWS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a toxicity classifier that does not penalize mentions of identity groups, and score all documents.

    The model is saved to ``model_dir``. If that directory exists, its model is loaded and no labels are needed.
    """
    docs = read_table(spark, data_dir, "documents")

    def fit() -> toxicity.ToxicityModel:
        return toxicity.fit_toxicity(
            docs, training_labels(spark, data_dir), max_rows=max_training_rows
        )

    model = _load_or_fit_model(spark, model_dir, fit, toxicity.ToxicityModel)
    return _with_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_rows: int = quality_model.MAX_TRAINING_ROWS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train an additive quality model (a sum of lookup tables) and score all documents.

    The model is saved to ``model_dir``. If that directory exists, its model is loaded and no labels are needed.
    """
    docs = read_table(spark, data_dir, "documents")

    def fit() -> quality_model.AdditiveModel:
        return quality_model.fit_quality(
            docs, training_labels(spark, data_dir), max_rows=max_training_rows
        )

    model = _load_or_fit_model(spark, model_dir, fit, quality_model.AdditiveModel)
    return _with_predictions(
        quality_model.score_quality(docs, model), quality_model.THRESHOLD
    )


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each document's quality metrics and failed rules, and apply the base and standard policies."""
    ledger = checkpoint(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    )
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return ledger.select(
        *base_columns,
        (~rule_ledger.BASE.keeps()).alias("base_failed"),
        rule_ledger.STANDARD.keeps().alias("kept"),
        *(name for name in ledger.columns if name not in base_columns),
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Report what each quality policy retains with and without each rule.

    If ``ledger_dir`` points to the Parquet output of ``quality_rule_ledger``, no document text is read.
    """
    if ledger_dir:
        return rule_ledger.compute_ablations(
            rule_ledger.with_failures(spark.read.parquet(ledger_dir))
        )
    return rule_ledger.compute_ablations(
        rule_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context-mixing model on 90% of the documents and score the likelihood of every document."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~in_fold(10, 0))
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def license_matches(
    spark: SparkSession, data_dir: str, *, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Detect the licenses in each document and return the span and coverage of every match."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"),
        LicenseIndex(min_coverage=min_coverage),
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Map each document to the minimum ``doc_id`` in its connected component of near duplicates."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=width, percent=percent
    ).components()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` most cosine-similar embeddings for each vector whose id is a multiple of ``query_every``."""
    return VectorIndex(read_table(spark, data_dir, "embeddings"), k=k).search(
        col("vec_id") % query_every == 0
    )


def source_mix_schedule(
    spark: SparkSession, data_dir: str, *, budget: float = 0.8, seed: int = 0
) -> DataFrame:
    """Schedule all documents, balancing sources as evenly as ``budget`` (a fraction of the total text) allows."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.schedule_blocks(
        docs, mixing.compute_balanced_weights(docs, budget=budget), seed=seed
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer(), capacity=capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=capacity
    )


def warc_capture_index(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and merge their captures into one sorted index."""
    output_dir = archive_dir or allocate_work_dir(spark, "archives", announce=True)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return build_index(read_archives(spark, output_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *(
            "url_key",
            "captured",
            "position",
            "capture_number",
            "archive",
            "offset",
            "length",
        ),
    )


def _load_or_fit_model(
    spark: SparkSession,
    folder: str | None,
    fit: Callable[[], _Model],
    kind: type[_Model],
) -> _Model:
    if folder is None:
        return fit()
    if not Files(spark, folder).exists(folder):
        # Coalesce to a single file so the model is written atomically.
        fit().as_table(spark).coalesce(1).write.parquet(folder)
    return kind.from_table(spark.read.parquet(folder))


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
