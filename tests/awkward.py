"""Synthetic input tables covering nulls, ties, duplicates and other edge cases."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import SALES
from tallyhouse.sources.datasets import LAYOUTS, input_path
from tests.samples import GOLDEN_CSV_FILE, make_csv_line, make_zip

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_SAMPLE_DATES = [
    date(2022, 10, 30) + timedelta(days) for days in (0, 1, 33, 62, 63, 360, 395, 427)
]
_EDGE_CASE_VALUES = {
    "region": ["North", "South", "north", "", None],
    "country": [
        "Gorvivane",
        "Murvilorn",
        "gorvivane ",
        "C\xf4",
        "Co\u0302",
        "𝔸",
        "*",
        "",
        None,
    ],
    "item_type": ["Jorvulorn Grain", "Jorvulorn Lamp", "Tea", "x" * 255, "", None],
    "sales_channel": ["Online", "Offline", "online", "", None],
    "order_priority": ["H", "M", "L", "C", " H", None],
    "order_date": [*_SAMPLE_DATES, None],
    "ship_date": [*_SAMPLE_DATES, date(2099, 12, 31), None],
    "units_sold": [1, 2, 3, 5, 8, 13, 0, -7, 10_007, None],
    "unit_price": [19.99, 0.123456789, 3.0, 0.0, -1.5, None],
    "unit_cost": [14.44, 0.1, 3.0, 0.0, None],
}
# Raw CSV field values that are valid, valid only in another dialect, or malformed.
_EDGE_CASE_CSV_FIELDS = {
    "country": ['"A, ""B"""', '""', " ", "é" * 255, "é" * 256, '"open'],
    "order_date": [
        "3/7/2021",
        " 03/07/2021 ",
        "2021-3-7",
        "2/30/2021",
        "07.03.2021",
        " ",
        "",
    ],
    "order_id": [*map(str, range(12)), "+7", "9223372036854775808", "1.0", ""],
    "units_sold": ["-3", " 4 ", '"1,234"', '"12,34"', "many", ""],
    "unit_price": ["1e2", ".5", "5.", "NaN", "1e999", "$4.50", "$ 4", "1d", ""],
    "note": ["a;b", '"unclosed, but last', "one,too many"],
}
_RULE_KINDS = ["not_null", "unique", "accepted_values", "range", "Range", None]


def write_tables(folder, tables):
    """Write every input table as Parquet. Any missing from ``tables`` are written empty."""
    for name, layout in LAYOUTS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in layout.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, input_path(str(folder), name))
    return str(folder)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def sample_fields(*names):
        return {name: rng.choice(_EDGE_CASE_VALUES[name]) for name in names}

    def make_sales_rows(count, id_limit, existing_rows=()):
        rows = list(existing_rows)
        for _ in range(count):
            new_id = {"order_id": rng.choice([0, None, *[rng.randrange(id_limit)] * 4])}
            new_row = sample_fields(*_EDGE_CASE_VALUES) | new_id
            base_row = rng.choice(rows or [new_row])
            rekeyed_row = base_row | new_id
            updated_row = base_row | sample_fields(rng.choice(list(_EDGE_CASE_VALUES)))
            rows.append(
                rng.choice(
                    [new_row, new_row, new_row, base_row, rekeyed_row, updated_row]
                )
            )
        return rows[len(existing_rows) :]

    def make_delivery_row(row):
        load_no = rng.choice([-1, 0, 2, 7])
        if rng.random() < 0.4:
            row = row | {
                "order_date": _SAMPLE_DATES[-1] + timedelta(load_no + rng.randrange(3))
            }
        offset = timedelta(hours=12 * rng.randrange(12), microseconds=rng.randrange(2))
        return row | {"load_no": load_no, "loaded_at": datetime(2024, 1, 1) + offset}

    def make_landing_line():
        changed_fields = rng.sample(list(_EDGE_CASE_CSV_FIELDS), 2)
        text = make_csv_line(
            **{name: rng.choice(_EDGE_CASE_CSV_FIELDS[name]) for name in changed_fields}
        )
        return rng.choice([text] * 8 + [text.replace(",", ";"), ""])

    def sample_optional_list(name):
        return rng.choice([None, [], *[rng.choices(_EDGE_CASE_VALUES[name], k=3)] * 2])

    def make_rule(rule_id):
        return {
            "rule_id": rule_id,
            "rule_kind": rng.choice(_RULE_KINDS),
            "target_column": rng.choice([*SALES, "Country", None]),
            "accepted": sample_optional_list("country"),
            "min_value": rng.choice([None, 0.0, 3.0, math.nan]),
            "max_value": rng.choice([None, 0.0, 3.0, math.nan]),
        }

    raw_rows = make_sales_rows(400, id_limit=300)
    files = [[make_landing_line() for _ in range(size)] for size in (200, 60, 1)]
    files += [files[1], files[1][::-1], files[1][:30]]
    return {
        "raw_sales_data": raw_rows,
        "raw_sales_deliveries": [
            make_delivery_row(row) for row in make_sales_rows(300, 500, raw_rows[:60])
        ],
        "source_archives": [
            {
                "archive_id": 1,
                "archive_name": "a",
                "zip_bytes": make_zip(("a.csv", GOLDEN_CSV_FILE)),
            }
        ],
        "landing_lines": [
            {"file_id": file_id, "line_no": line_no * (file_id + 2), "line_text": text}
            for file_id, lines in enumerate(files, -1)
            for line_no, text in enumerate(lines)
        ],
        "stored_country": [sample_fields("country", "region") for _ in range(7)],
        "stored_product": [
            sample_fields("item_type", "unit_cost", "unit_price") for _ in range(6)
        ],
        "dashboard_filters": [
            {
                "filter_id": filter_id,
                "date_from": rng.choice([None, rng.choice(_SAMPLE_DATES)]),
                "date_to": rng.choice([None, rng.choice(_SAMPLE_DATES)]),
                "countries": sample_optional_list("country"),
                "item_types": sample_optional_list("item_type"),
            }
            for filter_id in range(40)
        ],
        "check_rules": [make_rule(rule_id) for rule_id in range(200)],
        "orders": [
            {"o_custkey": rng.choice([*range(12), None]), "o_totalprice": price}
            for price in rng.choices(
                [0.1, 0.2, -0.3, 7.0, math.inf, math.nan, None], k=60
            )
        ],
        "customer": [
            {"c_custkey": key, "c_name": rng.choice(["A", None])} for key in range(9)
        ],
    }
