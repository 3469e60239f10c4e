import pytest

from plantshift.operators import recommend
from plantshift.plans import maintenance, maintenance_sql, moves
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    make_edge_case_tables,
    make_change,
    make_order_line,
    make_product_factory_rows,
    write_tables,
)


def test_upsert_handles_out_of_order_and_duplicate_corrections(
    spark, awkward, tmp_path, warehouse
):
    tables = make_edge_case_tables()
    lines = tables["order_lines"]
    changes = sorted(tables["order_corrections"], key=lambda row: row["changed_at"])
    newer_batch_dir = write_tables(
        tmp_path / "newer", order_lines=lines[:300], order_corrections=changes[80:]
    )
    older_batch_dir = write_tables(
        tmp_path / "older", order_lines=lines, order_corrections=changes[:100]
    )
    maintenance.upsert_order_corrections(spark, newer_batch_dir, warehouse)
    for input_dir in (older_batch_dir, awkward):
        merged_df = maintenance.upsert_order_corrections(spark, input_dir, warehouse)
        assert_matches_sql(merged_df, awkward, maintenance_sql.CORRECTED_ORDERS)


def test_refresh_rewrites_only_affected_months_and_drops_empty_groups(
    spark, tmp_path, warehouse
):
    lines = [
        make_order_line(1, order_date="5-1-2025"),
        make_order_line(2, order_date="5-2-2025"),
        make_order_line(3, order_date="5-3-2025", order_id="shared"),
        make_order_line(4, order_date="5-3-2025", order_id="shared"),
    ]
    changes = [
        make_change(1, line_id=2, day=1, cancelled=True),
        make_change(2, line_id=3, day=1, order_date="5-4-2025", units=7),
    ]
    report = VersionedTable(
        Warehouse.open(spark, warehouse) / maintenance.MONTHLY_DEMAND
    )

    def refresh(batch_name, corrections):
        input_dir = write_tables(
            tmp_path / batch_name, order_lines=lines, order_corrections=corrections
        )
        return maintenance.refresh_monthly_demand(spark, input_dir, warehouse).drop(
            "region"
        )

    refresh("none", [])
    january_partition = report.folders()[min(report.folders())]
    assert_same_rows(
        refresh("first", changes),
        [
            ("2025-01", 1, 2, 0, 0),
            ("2025-02", 0, 0, -1, -2),
            ("2025-03", 1, 2, 0, -2),
            ("2025-04", 1, 7, 1, 7),
        ],
    )
    assert_same_rows(
        refresh("again", changes),
        [("2025-01", 1, 2, 0, 0), ("2025-03", 1, 2, 0, 0), ("2025-04", 1, 7, 0, 0)],
    )

    refresh(
        "moved on", [*changes, make_change(3, line_id=3, day=2, order_date="5-5-2025")]
    )
    assert_same_rows(
        report.read().drop("region"),
        [("2025-01", 1, 2), ("2025-03", 1, 2), ("2025-05", 1, 2)],
    )
    assert january_partition in report.folders().values()


def test_refresh_includes_newly_added_lines(spark, tmp_path, warehouse):
    lines = [
        make_order_line(1, order_date="5-1-2025"),
        make_order_line(2, order_date="5-2-2025"),
    ]
    new_lines = [
        make_order_line(10 + month, order_date=f"6-{month}-2025") for month in (1, 2, 3)
    ]
    changes = [make_change(1, line_id=1, day=1, order_date="5-1-2025", units=5)]
    for source_lines in (lines, lines + new_lines):
        input_dir = write_tables(
            tmp_path / "data", order_lines=source_lines, order_corrections=changes
        )
        maintenance.refresh_monthly_demand(spark, input_dir, warehouse)
    report = VersionedTable(
        Warehouse.open(spark, warehouse) / maintenance.MONTHLY_DEMAND
    )
    assert_same_rows(
        report.read().drop("region"),
        [("2025-01", 2, 7), ("2025-02", 2, 4), ("2025-03", 1, 2)],
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (maintenance.upsert_order_corrections, maintenance.ORDERS),
        (maintenance.refresh_monthly_demand, maintenance.MONTHLY_DEMAND),
    ],
)
def test_already_applied_changes_do_not_rewrite_partitions(
    spark, tmp_path, warehouse, job, name
):
    large_line_id = 1 << 30
    lines = [make_order_line(1), make_order_line(large_line_id, order_date="5-6-2025")]
    changes = [
        make_change(1, line_id=1, day=1, units=5),
        make_change(2, line_id=large_line_id, day=2, order_date="5-6-2025", units=9),
    ]
    table = VersionedTable(Warehouse.open(spark, warehouse) / name)

    def run_and_list_partitions(batch_name, corrections):
        job(
            spark,
            write_tables(
                tmp_path / batch_name, order_lines=lines, order_corrections=corrections
            ),
            warehouse,
        )
        return set(table.folders().values())

    initial_partitions = run_and_list_partitions("first", changes[:1])
    assert run_and_list_partitions("again", changes[:1]) == initial_partitions
    assert len(run_and_list_partitions("more", changes) - initial_partitions) == 1


def test_stored_mapping_includes_products_added_between_runs(
    spark, tmp_path, warehouse
):
    lines = [make_order_line(1), make_order_line(2, product_name="Drop")]
    for mapping in (
        make_product_factory_rows(Bar="West"),
        make_product_factory_rows(Bar="West", Drop="East", Gum="south"),
    ):
        input_dir = write_tables(
            tmp_path / "data", order_lines=lines, product_factories=mapping
        )
        stored_df = moves.apply_factory_moves(spark, input_dir, warehouse)
    assert_same_rows(
        stored_df,
        [("Bar", "East", "West"), ("Drop", "East", None), ("Gum", "south", None)],
    )


def test_recommendation_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward, warehouse, monkeypatch
):
    store = Warehouse.open(spark, warehouse)
    write_reports = recommend.write_reports

    def fail_after_publish(ranking):
        if store.has(maintenance.RULE_RANKING):
            raise RuntimeError("power cut")
        return write_reports(ranking)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(recommend, "write_reports", fail_after_publish)
        maintenance.refresh_recommendations(spark, awkward, warehouse)
    previous_df = store.read(maintenance.RULE_RECOMMENDATIONS).select(
        "product_name", "recommended_factory"
    )

    changes_df = maintenance.refresh_recommendations(spark, awkward, warehouse)
    assert_matches_sql(changes_df, awkward, maintenance_sql.CHANGED_PICKS)
    assert_same_rows(
        previous_df, changes_df.select("product_name", "factory_before").dropna()
    )
    fingerprint_before = store.root.fingerprint()
    assert_same_rows(
        maintenance.refresh_recommendations(spark, awkward, warehouse), changes_df
    )
    latest_df = maintenance.refresh_recommendations(
        spark, awkward, warehouse, since_last_run=True
    )
    assert {row.status for row in latest_df.collect()} == {"same"}
    assert store.root.fingerprint() == fingerprint_before
