"""Tests for CSV import and export. The malformed records and edge-case strings are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from plantshift.operators import order_files as files
from plantshift.operators.prepare import build_clean_lines
from plantshift.plans import exchange, preparation
from plantshift.plans.inputs import CLEAN_ORDERS, open_network
from plantshift.session import session_settings
from plantshift.sources.csv_tables import (
    read_csv_table,
    read_export,
    read_order_records,
    rename_to_csv_headers,
    write_csv,
)
from plantshift.sources.tables import read_table
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import ORDER_HEADER, order_files, record, write_tables

SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "'",
    "é",
    "\0",
    "\ufeff",
    " ",
]
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ),
    *("NULL", "null", "\\N", "NaN", '""""', "long " * 40_000),
]


def test_malformed_records_are_quarantined_with_position_raw_text_and_reason(
    spark, tmp_path, warehouse
):
    malformed = [
        record(product='"cut of'),
        record() + ",extra",
        record(units="2.5"),
        record(date="31-02-2024"),
    ]
    csv_texts = [
        "\r\n".join([ORDER_HEADER, record(), "", *malformed]),
        f"Row ID,Sales\n{record()}",
    ]
    ingested_df = exchange.ingest_order_files(
        spark, write_tables(tmp_path, order_files=order_files(*csv_texts)), warehouse
    )
    expected_row = (
        1,
        2,
        1,
        "order-1",
        date(2025, 3, 7),
        "Same Day",
        "Sugar",
        "Gulf",
        "Bar",
        Decimal("10.5"),
        2,
        4,
        Decimal("6.5"),
    )
    assert ingested_df.collect() == [expected_row]
    assert_same_rows(
        Warehouse.open(spark, warehouse).read(exchange.REJECTED_RECORDS),
        [
            (1, 4, malformed[0], "broken_quoting"),
            (1, 5, malformed[1], "wrong_field_count"),
            (1, 6, malformed[2], "bad_units"),
            (1, 7, malformed[3], "bad_order_date"),
            (2, 2, record(), "missing_header"),
        ],
    )


def test_ingestion_preserves_extra_columns(spark, tmp_path, warehouse):
    csv_text = f'Gift Note,{ORDER_HEADER},Ship Date\n"for you, dear",{record()},'
    exchange.ingest_order_files(
        spark, write_tables(tmp_path, order_files=order_files(csv_text)), warehouse
    )
    stored_row = Warehouse.open(spark, warehouse).read(exchange.INGESTED_ORDERS).first()
    assert stored_row.extra_columns == {"Gift Note": "for you, dear", "Ship Date": None}


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    record_count = 20 * files.LINES_PER_BLOCK + 1
    csv_text = "\n".join(
        [
            ORDER_HEADER,
            *(record(line_id=line_no) for line_no in range(2, record_count + 2)),
        ]
    )
    records_df = files.read_records(
        read_table(
            spark,
            write_tables(tmp_path, order_files=order_files(csv_text)),
            "order_files",
        )
    )
    records_pdf = records_df.selectExpr(
        "line_no", "line_id", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(records_pdf.line_no) == list(range(2, record_count + 2))
    assert (records_pdf.line_no == records_pdf.line_id).all()
    assert records_pdf.task.value_counts(normalize=True).max() < 1 / 3


def test_export_round_trips_and_overwrites_previous_export(spark, awkward, warehouse):
    clean_df = build_clean_lines(
        read_table(spark, awkward, "order_lines"), open_network(spark, awkward)
    ).replace("", None)
    for _ in range(2):
        result_df = exchange.export_orders_csv(spark, awkward, warehouse)
    assert_same_rows(result_df, clean_df.select(*result_df.columns))
    assert_same_rows(
        read_export(spark, f"{warehouse}/{exchange.CSV_EXPORT}", clean_df.schema),
        clean_df,
    )


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    rows = [(text, text, text) for text in [None, *EDGE_CASE_TEXTS]]
    df = rename_to_csv_headers(
        spark.createDataFrame(
            rows, "division string, product_name string, factory string"
        )
    )
    write_csv(df, str(tmp_path / "mapping"))
    assert_same_rows(read_export(spark, str(tmp_path / "mapping"), df.schema), rows)
    assert_same_rows(
        read_csv_table(spark, str(tmp_path / "mapping"), "product_factories"), rows
    )


def test_dimension_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "mapping.csv").write_text(
        'Factory,Product Name,Division\r\nEast,"Bar, Dark",Sugar\r\nGone,Drop,\r\n'
    )
    (tmp_path / "sites.csv").write_text(
        "\ufeffLongitude,Opened,Factory,Latitude\n-77.5,1999,East,40.25"
    )
    dimensions_df = exchange.load_dimensions(
        spark, str(tmp_path / "mapping.csv"), str(tmp_path / "sites.csv")
    )
    assert_same_rows(
        dimensions_df,
        [
            ("Sugar", "Bar, Dark", "East", 40.25, -77.5),
            (None, "Drop", "Gone", None, None),
        ],
    )


def test_missing_column_or_malformed_number_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Factory,Latitude\nEast,40\n")
    with pytest.raises(ValueError, match="Longitude"):
        read_csv_table(spark, str(tmp_path / "short.csv"), "factories")
    (tmp_path / "bad.csv").write_text("Factory,Latitude,Longitude\nEast,north,1\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), "factories").collect()


def test_prepares_orders_from_imported_csv_files(spark, tmp_path):
    csv_texts = {
        "orders": "\n".join(
            row.split(",", 1)[1]
            for row in [f"{ORDER_HEADER},Customer ID", *[f"{record()},C-012"] * 2]
        ),
        "mapping": "Division,Product Name,Factory\nSugar,Bar,Delta",
        "factories": "Factory,Latitude,Longitude\nDelta,35.1175,-89.971107",
    }
    for name, text in csv_texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    data_dir = str(tmp_path / "data")
    lines_df = exchange.import_csv_tables(
        spark, data_dir, *(str(tmp_path / f"{name}.csv") for name in csv_texts)
    )
    assert_same_rows(
        lines_df.select("line_id", "customer_id"), [(0, "C-012"), (1, "C-012")]
    )
    assert_same_rows(
        preparation.clean_orders(spark, data_dir).select("factory", "distance"),
        [("Delta", 353.3429346)] * 2,
    )


def test_csv_preparation_assigns_status_to_every_line(spark, tmp_path, warehouse):
    def make_record(line_id, **overrides):
        return f"{line_id},{record(**overrides).split(',', 1)[1]},NULL"

    malformed = [make_record(4, units="many"), make_record(5) + ",extra"]
    rows = [
        make_record(1),
        make_record(1),
        make_record(2, date="31-02-2024"),
        make_record(3, product="Gum"),
        *malformed,
        malformed[0],
    ]
    csv_texts = {
        "orders": "\n".join([f"{ORDER_HEADER},Remark", *rows]),
        "mapping": "Division,Product Name,Factory\nSugar,Bar,Delta",
        "factories": "Factory,Latitude,Longitude\nDelta,35.1175,-89.971107",
    }
    for name, text in csv_texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    paths = [str(tmp_path / f"{name}.csv") for name in csv_texts]
    prepared_df = exchange.prepare_csv_orders(spark, str(tmp_path), *paths, warehouse)
    assert_same_rows(
        prepared_df.select("line_id", "factory", "status", "units"),
        [
            (1, "Delta", "clean", 2),
            (2, "Delta", "bad_date", None),
            (3, None, "unmapped_product", None),
            (4, None, "bad_record", None),
            (5, None, "bad_record", None),
        ],
    )
    store = Warehouse.open(spark, warehouse)
    assert_same_rows(
        store.read(exchange.MALFORMED_RECORDS).distinct(),
        [(4, malformed[0]), (5, malformed[1])],
    )
    assert store.read(CLEAN_ORDERS).first().remark == "NULL"
    with pytest.raises(ValueError, match="Order Date"):
        exchange.prepare_csv_orders(spark, str(tmp_path), paths[1], *paths[1:])


def test_orders_file_is_split_across_partitions_unless_multiline(spark, tmp_path):
    rows = [ORDER_HEADER, *(record(units=str(units)) for units in range(2000))]
    (tmp_path / "plain.csv").write_text("\n".join(row.split(",", 1)[1] for row in rows))
    (tmp_path / "broken.csv").write_text(
        "\n".join([ORDER_HEADER, record(product='"two\nlines"')])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = read_order_records(spark, str(tmp_path / "plain.csv"))
        assert records_df.rdd.getNumPartitions() > 4
        assert [row.units for row in sorted(records_df.collect())] == list(range(2000))
    assert (
        read_order_records(spark, str(tmp_path / "broken.csv"), multi_line=True)
        .first()
        .product_name
        == "two\nlines"
    )
