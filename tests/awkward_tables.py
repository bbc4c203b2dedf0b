"""Edge-case copies of the sample tables with skewed keys, 64-bit ids, nulls and boundary values.

All card numbers, names and malformed records here are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import SOURCE_SCHEMAS, source_path

NON_NULLABLE_COLUMNS = {
    "store_orders": {"entered_at"},
    "source_edits": {"edited_at", "op"},
    "world_languages": {"language_name"},
    "position_feed": {"satellite_id", "landed_at"},
    "crm_feed": {"line_no", "run_at"},
}
CLEAN_TABLES = {"price_ranges", "country_points", "nation"}
ID_COLUMNS = {
    "orderid",
    "customerid",
    "edit_id",
    "city_id",
    "row_no",
    "poll_id",
    "file_id",
}
SKEWED_CUSTOMER_ID = 17

# 02:30 on these dates falls in the daylight saving gap of the test session's time zone.
DST_GAP_2024 = datetime(2024, 3, 10, 2, 30)
DST_GAP_2025 = datetime(2025, 3, 9, 2, 30, 1, 5)
EDGE_CASE_TIMESTAMPS = [
    DST_GAP_2024,
    DST_GAP_2024 + timedelta(microseconds=1),
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a|b",
    '""',
    'a,"b"\r\nc',
    "x\ry",
    'a\\"b',
    "NA",
    "#x",
    "\t pad\xa0",
    "😀é",
    "Unknown",
]
EDGE_CASE_CARDS = [
    "0",
    "0018",
    "19\n",
    " 19 ",
    "\t18",
    "٣٣",
    "9" * 400,
    "",
    "  ",
    "Unknown",
    "+18",
]
EDGE_CASE_WEIGHTS = [
    "999999.995 g (a) ,/ 3 g ()",
    "1234567 g /// (x) g (y",
    "12. g          ",
    f"1.{'9' * 80} g",
    "(a) 5 g (b(c)) , , g",
    "\xa05\n g (😀😀😀)",
]
EDGE_CASE_DIMENSIONS = [
    " x  x ",
    "1 x 2 x 3 x 4mm",
    "mm 1 x 2 x 3",
    "1 x x 2 x 3",
    "0.005 x 0.004 x 000001",
]
ODD_DISPLAY_SPECS = [
    "99999999999 x 5 pixels 1 x 2 pixels",
    "1.2.3:4.5 ratio 00000000000007 ppi",
    "1.5 x 2 pixels 1:2:3 ratio 2.5 ppi",
    "1:2. ratio 2147483648 ppi 3 ppi",
]


def payload(epoch_seconds: object, latitude: object, longitude: object) -> str:
    position = f'{{"latitude": {latitude}, "longitude": {longitude}}}'
    return f'{{"timestamp": {epoch_seconds}, "iss_position": {position}}}'


def make_person_line(
    birth_date: str = "2000-01-01T00:00:00.000Z", age: str = "30", first: str = "Al"
) -> str:
    return f"male,Mr,{first},Bo,{birth_date},{age},NA"


ODD_PAYLOADS = [
    payload(0, '"90"', '"180"'),
    payload(9999999999, -90, -180),
    payload(10**10, 1, 1),
    payload(1741487400, '"1.0000005"', '"-1.0000005"'),
    payload(1741487401, "1e-4", "0.00001"),
    payload(1741487402, 1, 1) + " x",
    *(payload(epoch_seconds, 5, 5) for epoch_seconds in (86399, 86400, 86700, 87001)),
]
ODD_PERSON_LINES = [
    make_person_line("2000-02-29T12:00:00.000Z"),
    make_person_line("2001-02-29T12:00:00.000Z"),
    make_person_line("1582-10-10T00:00:00.000Z"),
    make_person_line("2007-03-11T02:30:00.000Z"),
    make_person_line("2000-03-01T00:00:00.000Z", "007"),
    make_person_line(age="1000"),
    make_person_line(first='"a,""b"""'),
    make_person_line(first='""'),
    make_person_line(first='"ab'),
    f"\xa0{make_person_line()}\x85",
]

# Maps table -> column -> (values to inject, fraction of rows to inject them into).
ODD_VALUES: dict[str, dict[str, tuple[Sequence, float]]] = {
    "store_orders": {
        "customerid": ([SKEWED_CUSTOMER_ID], 1 / 3),
        "entered_at": (EDGE_CASE_TIMESTAMPS, 0.15),
        "netamount": (
            [Decimal("9999999999.99"), Decimal("-9999999999.99"), Decimal("0.00")],
            0.05,
        ),
        "orderdate": ([date(2023, 1, 1), date(2025, 6, 30)], 0.01),
    },
    "store_customers": {
        "country": (EDGE_CASE_STRINGS, 0.2),
        "lastname": ([*EDGE_CASE_STRINGS, "x" * 70_000], 0.1),
        "creditcard": ([*EDGE_CASE_CARDS, *["9999999999999999"] * 20], 0.4),
    },
    "source_edits": {
        "edited_at": ([*EDGE_CASE_TIMESTAMPS, datetime(2026, 1, 1)], 0.2),
        "op": (["DELETE", "upsert"], 0.03),
        "country": (["A", "", "Unknown"], 0.5),
        "creditcard": (["18", "19", "19"], 0.5),
        "customerid": ([SKEWED_CUSTOMER_ID], 0.45),
    },
    "world_countries": {
        "country_name": (EDGE_CASE_STRINGS, 0.1),
        "population": ([1, -2000, 2000, 10**17], 0.2),
    },
    "world_cities": {
        "city_name": (EDGE_CASE_STRINGS, 0.1),
        "population": ([65535, 65536, -5, 10**14], 0.3),
    },
    "phone_specs": {"phone_id": ([1100], 1 / 3)},
    "phone_listings": {
        "id": ([1100], 1 / 3),
        "brand": (EDGE_CASE_STRINGS, 0.1),
        "phone": (EDGE_CASE_STRINGS, 0.2),
        "body_weight": ([*EDGE_CASE_STRINGS, *EDGE_CASE_WEIGHTS], 0.2),
        "body_dimensions": ([*EDGE_CASE_STRINGS, *EDGE_CASE_DIMENSIONS], 0.2),
        "display_resolution": (ODD_DISPLAY_SPECS, 0.1),
    },
    "country_points": {"continent": (["a/b=c%20:?", " ", "É"], 0.1)},
    "position_feed": {
        "satellite_id": ([1, 2**40], 1 / 3),
        "payload": (ODD_PAYLOADS, 0.1),
        "landed_at": (
            [DST_GAP_2025, datetime(1969, 12, 31, 23, 59, 58, 700_000)],
            0.03,
        ),
    },
    "crm_feed": {
        "csv_line": (ODD_PERSON_LINES, 0.15),
        "run_at": (
            [datetime(2028, 2, 29, 12), datetime(2027, 3, 1), DST_GAP_2025],
            1 / 3,
        ),
    },
    "lineitem": {"l_partkey": ([1, -7], 1 / 3)},
}


def write_edge_case_tables(sample_dir: str, target_dir: str) -> None:
    for table_name in SOURCE_SCHEMAS:
        table = pq.read_table(
            source_path(sample_dir, table_name)
        ).replace_schema_metadata(None)
        rows = table.to_pylist()
        for row in rows:
            _inject_edge_cases(table_name, row, template=rows[0])
        for row in rows:
            for column in ID_COLUMNS & row.keys():
                if row[column] is not None:
                    row[column] = (row[column] - 100) * (2**40 + 1)
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(edge_case_table, source_path(target_dir, table_name))


def _inject_edge_cases(table_name: str, row: dict, template: dict) -> None:
    # Seed from the row's content so that redelivered duplicates stay identical.
    rng = random.Random(repr(row))
    key_column, *value_columns = row
    for column, (values, fraction) in ODD_VALUES.get(table_name, {}).items():
        if rng.random() < fraction:
            row[column] = rng.choice(values)
    if table_name not in CLEAN_TABLES:
        for column in value_columns:
            if (
                column not in NON_NULLABLE_COLUMNS.get(table_name, ())
                and rng.random() < 0.01
            ):
                row[column] = None
    if table_name == "phone_specs" and rng.random() < 0.2:
        row.update(template, **{key_column: row[key_column]})
