"""Helpers for building small input tables. All names, orders and data errors are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plantshift.operators.regressors import ModelSettings
from plantshift.sources.tables import LINE_VALUES, MONEY, SCHEMAS

SMALL_MODEL_SETTINGS = ModelSettings(
    forest_trees=45, forest_depth=5, boosting_trees=5, boosting_depth=4
)

# Force large-table query plans on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 4),
}

FACTORIES = [
    {"factory": name, "latitude": latitude, "longitude": longitude}
    for name, latitude, longitude in [
        ("East", 40.7, -77.7),
        ("West", 36.1, -118.9),
        ("West  Annex", 36.1, -118.9),
        ('O\'Mill, "North"', 46.8, -98.6),
        ("south", 32.1, -98.1),
        ("Idle", 39.0, -94.3),
        ("Half Located", 41.0, None),
        ("Unlocated", None, None),
    ]
]
CENTERS = [
    {"region": name, "region_lat": latitude, "region_lon": longitude}
    for name, latitude, longitude in [
        ("Atlantic", 39.0, -76.0),
        ("Pacific", 37.0, -120.0),
        ("Río Sur", 29.6, -99.8),
    ]
]
ORDER_HEADER = "Row ID,Order ID,Order Date,Ship Mode,Division,Region,Product Name,Sales,Units,Cost,Gross Profit"


def make_order_line(line_id: int, **values) -> dict:
    """Build a valid order line, overriding the defaults with ``values``."""
    return {
        "line_id": line_id,
        "order_id": f"order-{line_id}",
        "order_date": "07-03-2025",
        "ship_mode": "Standard Class",
        "division": "Chocolate",
        "region": "Atlantic",
        "product_name": "Bar",
        "sales": Decimal(10),
        "units": 2,
        "cost": Decimal(4),
        "gross_profit": Decimal(6),
        "recorded_lead_days": 5,
        "entered_at": datetime(2025, 3, 7, 12),
    } | values


def make_change(
    change_id: int, line_id: int, day: int, cancelled: bool = False, **values
) -> dict:
    """Build an order correction dated the given day of April 2025."""
    new_values = (
        {}
        if cancelled
        else {name: make_order_line(line_id, **values)[name] for name in LINE_VALUES}
    )
    metadata = {
        "change_id": change_id,
        "line_id": line_id,
        "changed_at": datetime(2025, 4, day),
        "cancelled": cancelled,
    }
    return metadata | new_values


def make_product_factory_rows(**factory_by_product: str) -> list[dict]:
    return [
        {"product_name": product, "factory": factory}
        for product, factory in factory_by_product.items()
    ]


def write_parquet_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write input tables as Parquet. Dimensions default to ``FACTORIES``, ``CENTERS`` and a Bar-to-West mapping."""
    defaults = {
        "factories": FACTORIES,
        "region_centers": CENTERS,
        "product_factories": make_product_factory_rows(Bar="West"),
    }
    for table, rows in (defaults | tables).items():
        write_parquet_file(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def make_edge_case_tables(line_count: int = 700) -> dict[str, list[dict]]:
    """Build all input tables with skew: a hot product, order and duplicated line each cover about a third of rows."""
    rng = random.Random(7)
    # These names sort differently by code point than by UTF-16 code unit, and include NFC and NFD forms of one name.
    factories_by_product = {
        "Hot": ["West"],
        "hot": ["East", "East"],
        "Hot ": ["West  Annex"],
        "Crème": ["south", "East"],
        "Cre\u0300me": ['O\'Mill, "North"', None],
        "\uff21 wide": ["West", "Unlocated"],
        "\U0001f36c drop": ["south"],
        "": ["East"],
        'two\nlines, 6" \\ 100%': ["West"],
        "Stranded": ["Half Located"],
        "Closed": ["Not Listed"],
        "Orphan": [None],
        "Never Ordered": ["Idle"],
        "Never Made": [None],
        None: ["East"],
    }
    products = [
        name
        for name in factories_by_product
        if name not in ("Never Ordered", "Never Made")
    ] + ["Unmapped"]
    regions = ["Atlantic", "Pacific", "Río Sur"] * 3 + ["atlantic", "Offshore", ""]
    ship_modes = ["Same Day", "First Class", "Second Class", "Standard Class"] * 3 + [
        "Same Day ",
        "",
    ]
    invalid_dates = [
        "",
        "31-02-2024",
        "29-02-2025",
        "2024-06-17",
        "1-1-24",
        " 1-1-2024",
        "1-1-2024\n",
        "1-1-0000",
        "١-١-٢٠٢٤",
    ]

    def make_random_line(line_id: int) -> dict:
        entered_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(16 * 30 * 24))
        units = rng.choice([1, 2, 3, 3, 40, 0, -2])
        sales = units * Decimal(rng.randrange(1, 90_000)) / 10_000
        cost = units * Decimal("1.25")
        order_date = rng.choice(
            [
                f"{entered_at:%d-%m-%Y}",
                f"{entered_at.day}-{entered_at.month}-{entered_at.year}",
            ]
        )
        row = {
            "order_id": "bulk" if rng.random() < 0.33 else f"order-{line_id // 3}",
            "order_date": (
                rng.choice(invalid_dates) if rng.random() < 0.08 else order_date
            ),
            "ship_date": "01-01-2030",
            "ship_mode": rng.choice(ship_modes),
            "customer_id": rng.randrange(9),
            "division": rng.choice(["Chocolate", "Sugar", "Seasonal", "other"]),
            "region": rng.choice(regions),
            "product_name": "Hot" if rng.random() < 0.33 else rng.choice(products),
            "sales": sales,
            "units": units,
            "cost": cost,
            "gross_profit": sales - cost,
            "recorded_lead_days": rng.randrange(21),
            "note": rng.choice(
                [
                    "",
                    "NULL",
                    ' padded, "quoted" ',
                    "back\\slash\\",
                    "a\r\nb\nc\rd",
                    "#1",
                    '"',
                ]
            ),
        }
        with_nulls = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        return with_nulls | {"line_id": line_id, "entered_at": entered_at}

    lines = [make_random_line(line_id) for line_id in range(-5, line_count)]
    lines += [
        make_order_line(
            2**40, product_name="Rare", region="Pacific", ship_mode="Same Day"
        ),
        make_order_line(
            2**40 + 1, product_name="Rare", region="Pacific", ship_mode="First Class"
        ),
        make_order_line(
            2**40 + 2,
            product_name="Blank",
            region="Void",
            sales=None,
            units=None,
            gross_profit=None,
        ),
        make_order_line(
            2**40 + 3, product_name="Hot", ship_mode="Untimed", recorded_lead_days=None
        ),
        make_order_line(
            2**40 + 4,
            product_name="Hot",
            ship_mode="Once",
            entered_at=datetime(2025, 1, 1),
        ),
    ]
    factories_by_product |= {"Rare": ["East"], "Blank": ["East"]}
    lines += rng.sample(lines, 60) + [lines[10]] * (line_count // 2)
    rng.shuffle(lines)

    changes = []
    for change_id in range(150):
        line_id = rng.choice(
            [3, rng.randrange(60), line_count + rng.randrange(9), 2**40]
        )
        changes.append(
            make_change(
                change_id,
                day=rng.randint(1, 4),
                cancelled=rng.random() < 0.3,
                **make_random_line(line_id),
            )
        )
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)

    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 5, 1),
            "product_name": rng.choice(
                [*products, "Rare", "Rare", "Hot", "Hot", "Hot", "Never Ordered"]
            ),
            "priority": rng.choice(["speed", "profit", "balanced", "Speed", "", None]),
            "target_region": rng.choice(
                [None, "", "Atlantic", "Pacific", "Offshore", "Nowhere"]
            ),
        }
        for request_id in range(300)
    ]
    return {
        "order_lines": lines,
        "order_corrections": changes,
        "order_files": order_files(*EDGE_CASE_FILES),
        "product_factories": [
            {"product_name": name, "factory": factory}
            for name in factories_by_product
            for factory in factories_by_product[name]
        ],
        "factories": FACTORIES,
        "region_centers": CENTERS,
        "recommendation_requests": requests,
    }


def order_files(*csv_texts: str | None) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": f"desk/{file_id}.csv",
            "landed_at": datetime(2025, 1, 1),
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts, 1)
    ]


def record(line_id="1", date="7-3-2025", product="Bar", sales="10.5", units="2") -> str:
    """Build a CSV record matching ``ORDER_HEADER``."""
    return (
        f"{line_id},order-1,{date},Same Day,Sugar,Gulf,{product},{sales},{units},4,6.5"
    )


EDGE_CASE_FILES = [
    None,
    "",
    "",
    ORDER_HEADER,
    f"\n{ORDER_HEADER}\n{record()}",
    f"\ufeff{ORDER_HEADER}\r\n{record()}\r\n\r\n{ORDER_HEADER}\r\n{record()}",
    f"{ORDER_HEADER}\n{record()}\n",
    f"{ORDER_HEADER}\n{record()}\n",
    f"{ORDER_HEADER.replace('Cost', 'cost').replace('Region', 'Region ')}\n{record()}\n",
    f'Units,Gift Note,{ORDER_HEADER}\n9,"for ""you"", dear",{record(units="junk")}\n',
    f'"Row ID,{ORDER_HEADER}\n1,{record()}\n',
    "\n".join(
        [
            ORDER_HEADER,
            "," * 10,
            ",".join(['""'] * 11),
            " ",
            record() + ",",
            record()[:-4],
            *(
                record(product=name)
                for name in [
                    '"a,""b"""',
                    '""""',
                    " padded ",
                    '"cut of',
                    'bare"quote',
                    '"a"b',
                    "a\\",
                ]
            ),
            *(
                record(sales=amount)
                for amount in [
                    "-0.0001",
                    "1.23456",
                    "1.",
                    ".5",
                    "+1",
                    "1e3",
                    " 1",
                    "9" * 14,
                    "9" * 15,
                ]
            ),
            *(
                record(units=count)
                for count in ["-3", "007", "1.0", "2147483647", "2147483648", "-"]
            ),
            *(
                record(line_id=line_id)
                for line_id in [str(2**63 - 1), str(2**63), '"12"']
            ),
            *(
                record(date=date)
                for date in [
                    "29-02-2024",
                    "29-02-2025",
                    "7/3/2025",
                    "07-03-25",
                    "07-03-2025 ",
                ]
            ),
        ]
    ),
]
