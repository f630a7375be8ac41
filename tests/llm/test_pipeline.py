"""Test that each pipeline stage removes exactly the documents it targets. All text is synthetic."""

from __future__ import annotations

import corpus_pipeline
from cartwheel.llm.frames import checkpoint
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

DDL = "doc_id long, text string, source string"
LABELS_DDL = "doc_id long, toxic int"

CLEAN_ROWS = [
    (n, generate_text(n, 200), "hot" if n % 3 else f"small {n % 2}") for n in range(240)
] + [(240, generate_text(240, 200), None)]
TOXIC_ROWS = [
    (
        n,
        f"{generate_text(n, 60)} you blockhead {generate_text(-n, 60)} blockheads",
        "hot",
    )
    for n in range(300, 330)
]
LOW_QUALITY_ROWS = [
    (n, text, "hot")
    for n, text in enumerate(
        [None, "", "buy now " * 50, generate_text(403, 40).replace(" ", " | ")], 400
    )
]
DUPLICATE_ROWS = [
    (500 + n, CLEAN_ROWS[n][1] + " postscript" * (n % 2), "hot") for n in range(20)
]


def write_corpus(spark, data_dir, rows):
    with_conflicting_columns(create_df(spark, DDL, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows if row[0] and row[0] % 4]
    create_df(spark, LABELS_DDL, labels).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_ROWS + TOXIC_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = checkpoint(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = {row.doc_id for row in docs_df.select("doc_id").collect()}

    def get_doc_ids(rows):
        return {row[0] for row in rows}

    assert ids_by_stage["toxicity"] == get_doc_ids(
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS
    )
    assert ids_by_stage["quality_rules"] == get_doc_ids(CLEAN_ROWS + DUPLICATE_ROWS)
    assert ids_by_stage["near_duplicates"] == get_doc_ids(CLEAN_ROWS)
    dropped_sources = [
        source
        for doc_id, _, source in CLEAN_ROWS
        if doc_id not in ids_by_stage["source_mixing"]
    ]
    # The null source is smaller than one block, so the mixing schedule is allowed to drop it.
    assert set(dropped_sources) - {None} == {"hot"} and 30 < len(dropped_sources) < 55
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]
    assert (
        docs_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 2048")
        .isEmpty()
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [(*row, None) for row in make_edge_case_rows()]),
    )
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [(999,), (999,), (999,), (1009,), (None,)],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])
