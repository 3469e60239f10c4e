from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.session import session_settings
from plantshift.sources.files import Location
from plantshift.sources.scratch import (
    interim_tables,
    get_checkpoint_folder,
    stage,
    successive_tables,
)
from plantshift.sources.tables import read_table
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_failing_df(df: DataFrame) -> DataFrame:
    """Add an assertion that fails the Spark job when the DataFrame is evaluated."""
    return df.where(F.isnull(F.assert_true(F.col("id") < 0, F.lit("stopped"))))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Return a versioned table with IDs 0 to 29 in three partitions."""
    table = VersionedTable(Location(spark, str(tmp_path)), "id div 10")
    table.replace(spark.range(30))
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    folders_before = table.folders()
    snapshot_df = table.read()
    table.merge(
        spark.range(25, 35),
        lambda target_df, source_df: target_df.union(source_df).distinct(),
    )
    assert ids(table.read()) == list(range(35))
    assert {
        partition
        for partition, folder in table.folders().items()
        if folders_before.get(partition) != folder
    } == {2, 3}
    assert ids(snapshot_df) == list(range(30))
    assert table.superseded() == [str(table.location / folders_before[2])]


def test_readers_always_see_latest_version(spark, table):
    for batch_id in range(8):
        table.replace(spark.range(0), partitions=set(), batch=batch_id)
        assert table.last_batch() == batch_id


def test_replace_drops_empty_partitions(spark, table):
    table.replace(spark.range(0), partitions={0, 1})
    assert ids(table.read()) == list(range(20, 30))
    table.replace(spark.range(0))
    assert ids(table.read()) == []


def test_failed_merge_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(5), lambda target_df, source_df: make_failing_df(target_df)
        )
    assert ids(table.read()) == list(range(30))


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace(spark.range(15), partitions={0})
    assert ids(table.read()) == list(range(30))


def test_reopened_table_keeps_original_partitioning(spark, table):
    assert VersionedTable(table.location, "id").partitions_of(spark.range(12)) == {0, 1}


def test_reading_partially_written_table_raises(spark, warehouse):
    store = Warehouse.open(spark, warehouse)
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", make_failing_df(spark.range(3)))
    with pytest.raises(FileNotFoundError, match="no finished table numbers"):
        store.read("numbers")


def test_write_json_overwrites_entire_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "deep/note.json"
    file.write_json({"name": "a long first value"})
    file.write_json(["Río"])
    assert file.read_json() == ["Río"]


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        get_checkpoint_folder(spark)
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = stage(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)


def test_read_table_reports_missing_table_or_column(spark, tmp_path: Path):
    with pytest.raises(FileNotFoundError, match="factories is missing"):
        read_table(spark, str(tmp_path), "factories")
    spark.sql("SELECT 'East' AS factory, 1.0D AS latitude").write.parquet(
        str(tmp_path / "factories.parquet")
    )
    with pytest.raises(ValueError, match="factories lacks required columns: longitude"):
        read_table(spark, str(tmp_path), "factories")


def test_only_interim_tables_are_deleted_on_context_exit(spark):
    with interim_tables(spark) as stage_interim:
        interim_df = stage_interim(spark.range(3))
        result_df = stage(interim_df)
        interim_file = Location(spark, interim_df.inputFiles()[0])
        assert interim_file.exists()
    assert not interim_file.exists() and result_df.count() == 3


def test_publish_updates_all_tables_or_none(spark, warehouse):
    store = Warehouse.open(spark, warehouse)
    with store.publish("a", "b") as staging:
        staging.write("a", spark.range(1))
        staging.write("b", spark.range(1))
        assert not store.has("a")
    with pytest.raises(RuntimeError), store.publish("a", "b") as staging:
        staging.write("a", spark.range(2))
        raise RuntimeError("power cut")
    assert [store.read(name).count() for name in "ab"] == [1, 1]


def test_successive_tables_retains_only_latest_iteration(spark):
    df, files = spark.range(3), []
    with successive_tables(spark) as stage_next:
        for _ in range(3):
            df = stage_next(df.selectExpr("id + 1 AS id"))
            files.append(Location(spark, df.inputFiles()[0]))
        assert [file.exists() for file in files] == [False, False, True] and df.agg(
            {"id": "min"}
        ).first()[0] == 3
    assert not files[-1].exists()
