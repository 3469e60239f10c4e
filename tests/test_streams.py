"""Tests that streaming results match batch results, regardless of row arrival order, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plantshift.operators.features import build_feature_rows
from plantshift.operators.models import LeadTimeModel
from plantshift.operators.prepare import build_clean_lines
from plantshift.plans import (
    maintenance_sql,
    preparation_sql,
    reports_sql,
    routes_sql,
    training,
)
from plantshift.plans.inputs import open_network, open_orders
from plantshift.sources.tables import read_table
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse
from plantshift.streaming import jobs, jobs_sql, orders, sinks
from plantshift.streaming.copies import deduplicate_within_batches
from plantshift.streaming.feeds import stream_table
from plantshift.streaming.sinks import StreamSettings, read_appended_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.tables import (
    make_edge_case_tables,
    make_order_line,
    write_parquet_file,
    write_tables,
)

EXPECTED_SQL_BY_JOB = {
    jobs.stream_monthly_demand: reports_sql.MONTHLY_DEMAND,
    jobs.stream_route_metrics: routes_sql.ROUTES_WITH_WORST_DAYS,
    jobs.stream_factory_load: jobs_sql.SLIDING_FACTORY_LOAD,
    jobs.stream_order_corrections: maintenance_sql.LATEST_CHANGES,
}


@pytest.fixture
def run_with_a_crash(spark, tmp_path: Path, warehouse, monkeypatch):
    """Run a job on half the edge-case rows, fail between the sink write and the checkpoint commit, then restart."""
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path, product_factories=tables["product_factories"])
    original_start = sinks._start

    def write_input_half(half: int):
        for table in ("order_lines", "order_corrections"):
            write_parquet_file(
                tmp_path / f"{table}.parquet" / f"{half}.parquet",
                table,
                tables[table][half::2],
            )

    def start_with_failing_sink(stream_df, checkpoint, write_batch, settings):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_start(stream_df, checkpoint, write_then_fail, settings)

    def run(job):
        write_input_half(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(sinks, "_start", start_with_failing_sink)
            job(spark, data_dir, warehouse)
        write_input_half(1)
        return job(spark, data_dir, warehouse)

    return run


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_streaming_aggregates_match_batch_results_after_restart(
    awkward, run_with_a_crash, job
):
    assert_matches_sql(run_with_a_crash(job), awkward, EXPECTED_SQL_BY_JOB[job])


def test_each_line_is_cleaned_or_quarantined_exactly_once(
    spark, awkward, warehouse, run_with_a_crash
):
    streamed_df = run_with_a_crash(jobs.stream_clean_orders)
    expected_df = build_clean_lines(
        read_table(spark, awkward, "order_lines"), open_network(spark, awkward)
    )
    assert_same_rows(streamed_df, expected_df.select(*streamed_df.columns))
    rejected_df = read_appended_table(
        Warehouse.open(spark, warehouse) / orders.REJECTED_ORDERS
    )
    assert_matches_sql(rejected_df, awkward, preparation_sql.REJECTED_LINES)


def test_micro_batch_updates_state_store_once_with_salted_join(
    spark, awkward, warehouse, as_if_large
):
    store = Warehouse.open(spark, warehouse)
    network = open_network(spark, awkward)
    query = orders.start_clean_orders_stream(
        stream_table(spark, awkward, "order_lines", store / "landing"), network, store
    )
    query.awaitTermination()
    lines_df = read_table(spark, awkward, "order_lines")
    state_rows_updated = sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )
    assert state_rows_updated == lines_df.select("line_id").distinct().count()
    expected_df = build_clean_lines(lines_df, network)
    assert_same_rows(
        read_appended_table(store / orders.CLEAN_ORDERS).select(*expected_df.columns),
        expected_df,
    )


def test_each_line_is_scored_exactly_once_unless_category_is_unseen(
    spark, awkward, warehouse, run_with_a_crash
):
    streamed_df = run_with_a_crash(jobs.stream_score_orders)
    store = Warehouse.open(spark, warehouse)
    unscored_df = read_appended_table(store / orders.UNSCORED_LINES)
    assert 0 < unscored_df.count() < 5
    scorable_df = build_feature_rows(open_orders(spark, awkward)).join(
        unscored_df, ["line_id", "factory"], "left_anti"
    )
    expected_df = LeadTimeModel.load(store / training.ALL_LINES_MODEL).predict(
        scorable_df
    )
    assert_same_rows(
        streamed_df, expected_df.select("line_id", "factory", "prediction")
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, id) AS line_id", "STRING(NULL) AS order_id"
    )
    remaining_ids = [
        line_id
        for line_id, _ in collect_tuples(
            deduplicate_within_batches(skewed_df, skewed_df.columns)
        )
    ]
    assert set(remaining_ids) == {0} | {
        line_id for line_id in range(30_000) if line_id % 3
    }
    assert remaining_ids.count(0) < 10


def test_single_file_is_processed_once_across_multiple_micro_batches(
    spark, sample, warehouse
):
    original_conf = dict(spark.conf.getAll)
    table = VersionedTable(Warehouse.open(spark, warehouse) / orders.MONTHLY_DEMAND)
    for _ in range(2):
        assert_matches_sql(
            jobs.stream_monthly_demand(spark, sample, warehouse),
            sample,
            reports_sql.MONTHLY_DEMAND,
        )
        assert table.last_batch() == 2
    assert dict(spark.conf.getAll) == original_conf


@pytest.mark.parametrize(
    "job", [jobs.stream_clean_orders, jobs.stream_order_corrections]
)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_running_stream_updates_table_when_new_file_arrives(spark, tmp_path, warehouse):
    store = Warehouse.open(spark, warehouse)
    report = VersionedTable(store / orders.MONTHLY_DEMAND)
    write_parquet_file(
        tmp_path / "order_lines.parquet/first.parquet",
        "order_lines",
        [make_order_line(1)],
    )
    write_parquet_file(
        tmp_path / "late.parquet",
        "order_lines",
        [make_order_line(1), make_order_line(2, order_id="order-1")],
    )
    lines_df = stream_table(spark, str(tmp_path), "order_lines", store / "landing")
    query = orders.start_monthly_demand_stream(
        lines_df, store, StreamSettings(poll_interval="1 second", state_partitions=2)
    )
    try:
        query.processAllAvailable()
        assert_same_rows(report.read(), [("2025-03", "Atlantic", 1, 2)])
        (tmp_path / "late.parquet").rename(
            tmp_path / "order_lines.parquet/late.parquet"
        )
        query.processAllAvailable()
        assert_same_rows(report.read(), [("2025-03", "Atlantic", 1, 4)])
    finally:
        query.stop()
