from dataclasses import replace
from threading import Barrier

import pytest

from plantshift.plans import end_to_end
from plantshift.plans.end_to_end import STAGES, SourcingRun, sourcing_end_to_end
from plantshift.plans.preparation_sql import CLEAN_ORDERS_DETERMINISTIC_COLUMNS
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    SMALL_MODEL_SETTINGS,
    make_edge_case_tables,
    make_order_line,
    write_tables,
)


@pytest.fixture(scope="module")
def unbroken(spark, awkward):
    return sourcing_end_to_end(spark, awkward, settings=SMALL_MODEL_SETTINGS)


def finished(run: SourcingRun) -> list[str]:
    return [stage for stage in STAGES if run.is_finished(stage)]


def test_every_product_with_complete_clean_rows_gets_one_recommendation(
    awkward, unbroken
):
    expected_sql = f"""
        SELECT product_name, count(DISTINCT line_id) AS line_count, min(factory) AS current_factory
        FROM ({CLEAN_ORDERS_DETERMINISTIC_COLUMNS})
        WHERE region || ship_mode IS NOT NULL AND sales + units + cost + gross_profit IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        unbroken.select("product_name", "line_count", "current_factory"),
        awkward,
        expected_sql,
    )
    for row in unbroken.collect():
        assert row.is_current_best == (row.recommended_factory == row.current_factory)
        assert (
            row.composite_score == 0 if row.is_current_best else row.composite_score > 0
        )
        # The recorded lead times are pure noise, so this RMSE is only achievable by training on modelled lead times.
        assert 1 < row.test_rmse < 1.8


def test_interrupted_run_resumes_and_skips_finished_stages(
    spark, unbroken, tmp_path, warehouse, monkeypatch
):
    data_dir = write_tables(tmp_path, **make_edge_case_tables())
    run = SourcingRun(data_dir, Warehouse.open(spark, warehouse), SMALL_MODEL_SETTINGS)
    store_segments = end_to_end.store_segments

    def store_then_fail(*args):
        store_segments(*args)
        raise RuntimeError("power cut")

    assert (
        "split"
        in sourcing_end_to_end(
            spark, data_dir, warehouse, "split", SMALL_MODEL_SETTINGS
        ).columns
    )
    assert finished(run) == ["prepare", "split"]

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(end_to_end, "store_segments", store_then_fail)
        sourcing_end_to_end(spark, data_dir, warehouse, settings=SMALL_MODEL_SETTINGS)
    assert finished(run) == ["prepare", "split", "train"]

    with monkeypatch.context() as patch:
        for function_name in ("store_clean_orders", "store_splits", "store_models"):
            patch.delattr(end_to_end, function_name)
        assert_same_rows(
            sourcing_end_to_end(
                spark, data_dir, warehouse, settings=SMALL_MODEL_SETTINGS
            ),
            unbroken,
        )
    assert finished(run) == list(STAGES)

    assert finished(
        replace(run, settings=replace(SMALL_MODEL_SETTINGS, forest_trees=3))
    ) == ["prepare", "split", "segment"]
    run.execute("split")
    assert finished(run) == ["prepare", "split", "segment"]
    write_tables(tmp_path, order_lines=[make_order_line(1)])
    assert finished(run) == []


def test_input_change_during_stage_leaves_it_unfinished(
    spark, tmp_path, warehouse, monkeypatch
):
    run = SourcingRun(
        write_tables(tmp_path, order_lines=[make_order_line(1)]),
        Warehouse.open(spark, warehouse),
    )
    store_clean_orders = end_to_end.store_clean_orders

    def store_then_update_input(*args):
        store_clean_orders(*args)
        write_tables(tmp_path, order_lines=[make_order_line(1), make_order_line(2)])

    monkeypatch.setattr(end_to_end, "store_clean_orders", store_then_update_input)
    run.execute("prepare")
    assert finished(run) == []


def test_unknown_stage_raises_with_stage_name(spark, awkward):
    with pytest.raises(ValueError, match="Unknown stage 'deploy'"):
        sourcing_end_to_end(spark, awkward, stage="deploy")


def test_train_and_segment_stages_run_concurrently(spark, awkward, monkeypatch):
    barrier, completed_stages = Barrier(2), []

    def fake_work(_, stage):
        if stage in ("train", "segment"):
            barrier.wait(timeout=60)
        completed_stages.append(stage)

    monkeypatch.setattr(SourcingRun, "_work", fake_work)
    monkeypatch.setattr(SourcingRun, "summary", finished)
    monkeypatch.setattr(Warehouse, "read", lambda *_: None)
    assert sourcing_end_to_end(spark, awkward) == list(STAGES)
    assert sorted(completed_stages) == sorted(STAGES) and completed_stages[-2:] == [
        "what_if",
        "recommend",
    ]
