"""Tests for input and output tables, the versioned store and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from cartwheel.plans.quality.audits import audit_referential_integrity
from cartwheel.sources.files import Files
from cartwheel.sources.outputs import Outputs
from cartwheel.sources.store import (
    COMPACTION_FAN_IN,
    KEEP_VERSIONS_SETTING,
    ConcurrentWriteError,
    Store,
)
from cartwheel.sources.tables import SchemaMismatchError, ShardRange, Tables
from cartwheel.sources.workspace import materialize, get_checkpoint_dir, temporary_steps
from tests.support import assert_rows_equal, create_df, physical_plan


def test_draft_is_isolated_until_published(spark, tmp_path):
    store = Store(spark, tmp_path)
    original_df = store.save("numbers", spark.range(1))
    draft = store.draft()
    draft.append("numbers", spark.range(5, 6))
    draft.replace("others", spark.range(2))
    draft.progress["read"] = 7
    assert_rows_equal(draft.read("numbers"), [(0,), (5,)])
    assert (set(store.current().tables), store.current().progress) == ({"numbers"}, {})
    assert_rows_equal(store.read("numbers"), [(0,)])

    draft.publish()
    assert Store(spark, tmp_path).current().progress == {"read": 7}
    assert_rows_equal(store.read("numbers"), [(0,), (5,)])
    assert_rows_equal(original_df, [(0,)])
    with pytest.raises(KeyError, match="letters"):
        store.read("letters")


def test_concurrent_write_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    stale_draft = store.draft()
    stale_draft.replace("numbers", spark.range(9))
    store.save("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_concurrent_write_is_rejected_when_detected_at_rename(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    stale_draft = store.draft()
    stale_draft.replace("numbers", spark.range(9))
    store.save("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(Files, "exists", lambda files, path: False)
        stale_draft.publish()
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_compaction_merges_small_appends_without_rewriting_large_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    large_files = set(store.save("numbers", spark.range(100, 100_000)).inputFiles())
    for i in range(2 * COMPACTION_FAN_IN + 2):
        draft = store.draft()
        draft.append("numbers", spark.range(i, i + 1, 1, 1))
        assert (
            len(draft.publish().tables["numbers"].folder_bytes) <= COMPACTION_FAN_IN + 2
        )
    assert large_files < set(store.read("numbers").inputFiles())
    assert_rows_equal(
        store.read("numbers").filter("id < 101"),
        [(n,) for n in [*range(2 * COMPACTION_FAN_IN + 2), 100]],
    )


def test_retention_deletes_only_superseded_dirs_from_same_run(spark, tmp_path):
    session = spark.newSession()
    earlier_run_df = Store(session, tmp_path).save("numbers", session.range(1))
    session.conf.set(KEEP_VERSIONS_SETTING, "2")
    store = Store(session, tmp_path)
    *_, previous_df, latest_df = [
        store.save("numbers", session.range(size)) for size in range(2, 6)
    ]
    assert [df.count() for df in (earlier_run_df, previous_df, latest_df)] == [1, 4, 5]
    assert len(list((tmp_path / "numbers").iterdir())) == 3


def test_outputs_overwrite_and_clear_single_partitions_and_keep_backups(
    spark, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    df = create_df(spark, "n long, day string", [(1, "01"), (2, "1"), (3, "21")])
    outputs.install({"days": outputs.stage(df, ["day"])})
    outputs.save("days/day=1", create_df(spark, "n long", [(20,), (21,)]))
    outputs.save("days/day=21", create_df(spark, "n long", []))
    with pytest.raises(Exception, match="executor lost"):
        outputs.save(
            "days", df.selectExpr("CAST(raise_error('executor lost') AS long) AS n")
        )
    assert_rows_equal(
        outputs.read("days", df.schema), [(1, "01"), (20, "1"), (21, "1")]
    )
    assert_rows_equal(
        spark.read.parquet(*map(str, tmp_path.glob("_previous/*/days/*"))), [(2,), (3,)]
    )


def test_sharded_export_uses_partition_pruning(spark, data_root, tmp_path):
    unpartitioned_tables = Tables(spark, str(data_root / "sf0.001"))
    july = ShardRange.parse("20170701-20170731")
    export_df = unpartitioned_tables.sessions(ShardRange("20170625", "20170705"))
    export_df.write.partitionBy("shard_day").parquet(
        str(tmp_path / "web_sessions.parquet")
    )
    sharded_df = Tables(spark, str(tmp_path)).sessions(july).select(export_df.columns)
    assert "PartitionFilters: [isnotnull(shard_day" in physical_plan(sharded_df)
    assert_rows_equal(sharded_df, export_df.filter(july.condition()))


def test_audit_reports_all_schema_mismatches(spark, empty_dir):
    tables = Tables(spark, empty_dir)
    accounts_df = tables.accounts.drop("user_name").withColumn("owner_id", lit("text"))
    with pytest.raises(
        SchemaMismatchError,
        match="user_name is missing; accounts.owner_id is string, expected bigint",
    ):
        audit_referential_integrity(tables.replacing(accounts=accounts_df))
    with pytest.raises(ValueError, match="unknown tables: acounts"):
        tables.replacing(acounts=accounts_df)


def test_materialize_truncates_lineage_using_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).groupBy("id").count())
    assert "Exchange" not in physical_plan(materialized_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_steps_cleans_up_only_its_own_dirs(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark) as temp_dirs:
        assert materialize(outer_df).count() == 3 and Path(temp_dirs[0]).exists()
    assert not Path(temp_dirs[0]).exists() and outer_df.count() == 3


def mock_session_without_shared_dir(master):
    settings = {}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=SimpleNamespace(get=settings.get, set=settings.__setitem__),
        sparkContext=context,
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_checkpoint_dir(mock_session_without_shared_dir("local[2]"))).parent
        == tmp_path
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(mock_session_without_shared_dir(master))
