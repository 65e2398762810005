"""Generate small synthetic test tables with as many edge cases and malformed values as the formats allow.

Values are sampled from short lists so that ties, exact duplicates, cycles and key collisions are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BLANKS = [None, None, "", "  ", "\t", "\xa0"]
# The last two values sort in opposite order by code point and by UTF-16 code unit.
TEXTS = [
    "a",
    "A",
    "b c",
    'say "hi"',
    "x,y;z|w",
    "back\\slash",
    "é",
    "\N{FULLWIDTH TILDE}",
    "\N{WRENCH}",
]
IDS = [
    "0",
    "00",
    "7",
    "007",
    "7\t",
    "kx-1",
    "KX-1",
    "0kx-1",
    "é1",
    "É1",
    *(f"M{n}" for n in range(60)),
]
PROFIT_CENTERS = ["p1", *(f"P{n}" for n in range(24))]
PRODUCT_GROUPS = ["1", *(f"{n:03d}" for n in range(30))]
CHANNELS = ["01", "1", "02", "X9"]
INTEGERS = [
    "1",
    "01",
    "+1",
    "-1",
    "3",
    "2024",
    "x",
    "12.5",
    "1\t",
    "2147483648",
    "9223372036854775808",
    "٣",
]
NUMBERS = [
    *INTEGERS,
    "1.235",
    "-1.235",
    "1.20E2",
    "5.",
    ".5",
    "12,50",
    "12.50-",
    "1e999",
    "99999999999.995",
    "NaN",
    "1d",
]
ISO_DATES = [
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-03-10",
    "2023-12-31",
    "2024-1-5",
    "2024-02-30",
    "0000-01-01",
]
DAY_FIRST_DATES = [
    *(
        "01.01.2024",
        "02.01.2024",
        "28.02.2024",
        "29.02.2024",
        "01.03.2024",
        "10.03.2024",
        "31.12.2099",
    ),
    *("10.10.1582", "5.1.2024", "30.02.2024", "00.00.0000", "2024-01-01"),
]
TIMESTAMPS = [
    *(
        f"2024-{day} {time}"
        for day in ("01-01", "02-29", "03-01", "03-10")
        for time in ("00:00:00", "02:30:00")
    ),
    *(
        "2024-03-10 03:30:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-03-01",
    ),
]
LOAD_TIMES = [
    datetime(2024, 1, 25, 2, 30) + timedelta(days=n)
    for n in (0, 1, 2, 7, 8, 9, 20, 34, 35, 36, 37, 45, 46)
]
VALUES_BY_COLUMN = {
    "id_date": [
        "20240228",
        "20240229",
        "20240301",
        "20240310",
        "20231231",
        "020240301",
        "x",
    ],
    "date_": ISO_DATES,
    "year_": ["2024", "2024", *INTEGERS],
    "month_": INTEGERS,
    "day_": INTEGERS,
    "distribution_channel_cd": CHANNELS,
    "material_id": IDS + ["HOT"] * 30,
    "material_type": ["FINI", "RAWM", "fini"],
    "plant_cd": INTEGERS,
    "product_group_hierarchy": PRODUCT_GROUPS,
    "parent_hierarchy": [*PRODUCT_GROUPS, "unknown", None],
    "profit_center_cd": PROFIT_CENTERS + ["P0"] * 10,
    "parent_center_cd": [*PROFIT_CENTERS, "unknown"],
    "barcode": [None] * 60
    + ["0000000000000", "123", *(f"200000000000{n}" for n in range(9))],
    "successor_id": [None] * 200 + [*IDS, "gone", "lost"],
    "standard_price": NUMBERS,
    "net_weight": NUMBERS,
    "created_on": DAY_FIRST_DATES,
    "valid_from": DAY_FIRST_DATES,
    "valid_to": DAY_FIRST_DATES,
    "changed_at": TIMESTAMPS,
    "posted_at": TIMESTAMPS + ISO_DATES,
    "amount": [*NUMBERS, "-0.5", "+12.34", "9" * 13 + ".99", "9" * 14],
    "deletion_flag": [None, None, None, "X", "x"],
    "plant cd": ["0010", "10", "2147483648"],
    "Floor area m²": ["1", "1.5"],
    "opened": ["2024-01-01", "2024-01-01 10:00:00"],
    "Maß": ["true", "FALSE"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sizes = {
        "z_date": 60,
        "z_distch": 25,
        "z_material": 500,
        "z_prfcent": 150,
        "z_prodgrp": 80,
    }
    tables = {
        name: _generate_dimension_rows(rng, name, size) for name, size in sizes.items()
    }
    for table in ("z_prfcent", "z_prodgrp"):
        key_column = DIMENSIONS[table].columns[0]
        tables[table] += [
            bronze_row(table, load_time, **{key_column: " named nowhere"})
            for load_time in LOAD_TIMES[:2]
        ]
    return tables | {
        "landing_files": _generate_landing_files(rng),
        "taxi_trips": _generate_trips(rng),
        "ledger_files": _generate_ledger_files(rng),
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def bronze_row(
    table: str, load_time: datetime = LOAD_TIMES[0], **values: str | None
) -> tuple:
    """Build a bronze row from the given values. Unspecified data columns are null."""
    data = [values.get(column) for column in DIMENSIONS[table].columns]
    return (*data, load_time, load_time.date(), "run", f"{table}/file.csv", table, ",")


def _generate_value(rng: random.Random, column: str) -> str | None:
    value = rng.choice(
        BLANKS if rng.random() < 0.1 else VALUES_BY_COLUMN.get(column, TEXTS)
    )
    return f" {value}  " if value and rng.random() < 0.1 else value


def _generate_dimension_rows(
    rng: random.Random, table: str, min_rows: int
) -> list[tuple]:
    columns = DIMENSIONS[table].columns
    rows = [bronze_row(table, LOAD_TIMES[3])]
    while len(rows) < min_rows:
        values = {column: _generate_value(rng, column) for column in columns}
        load_time = rng.choice(LOAD_TIMES) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
        rows += [bronze_row(table, load_time, **values)] * rng.choice(
            [1, 1, 1, 2, 7] if len(rows) % 9 == 0 else [1]
        )
        if rng.random() < 0.3:
            updated_column = rng.choice(columns[1:])
            update_time = rng.choice([load_time, rng.choice(LOAD_TIMES)])
            rows.append(
                bronze_row(
                    table,
                    update_time,
                    **values | {updated_column: _generate_value(rng, updated_column)},
                )
            )
    rng.shuffle(rows)
    return [
        row if index % 3 else (*row[:-4], "unknown", *row[-3:])
        for index, row in enumerate(rows)
    ]


def _generate_trips(rng: random.Random) -> list[tuple]:
    days = [
        datetime(2024, 2, 29),
        datetime(2024, 3, 1),
        datetime(2024, 3, 10),
        datetime(1969, 12, 31),
    ]
    times = [
        None,
        *(day + timedelta(minutes=minutes) for day in days for minutes in (0, 179)),
    ]
    amounts = [None, 0.0, -5.0, 2.5, 7.25, 12.0, 48.0]
    zones = [None, 1, 2, 3]
    rows = [
        tuple(map(rng.choice, (times, times, amounts, amounts, zones, zones)))
        for _ in range(200)
    ]
    edge_cases = [(4, None), (5, float("nan")), (5, 1.0), (6, float("inf")), (7, 1e300)]
    return (
        rows
        + rows[:9]
        + [(times[1], times[2], fare, fare, zone, None) for zone, fare in edge_cases]
    )


def _generate_csv_content(rng: random.Random, columns: list[str]) -> str:
    delimiter = rng.choice(",;|\t")
    line_end = rng.choice(["\n", "\r\n", "\r"])
    always_quote = rng.random() < 0.3

    def format_line(values: list[str | None]) -> str:
        def format_field(value: str) -> str:
            needs_quotes = always_quote or delimiter in value or value.startswith('"')
            return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

        return delimiter.join(format_field(value or "") for value in values)

    format_name = rng.choice(
        [str.upper, str.title, lambda name: f" {name.replace('_', '-')} "]
    )
    lines = rng.choice([[], [], ["", " \t"]]) + [
        format_line([format_name(name) for name in columns])
    ]
    for _ in range(rng.choice([0, 1, 8, 8])):
        values = [_generate_value(rng, name) for name in columns]
        lines += rng.choice(
            [[format_line(values)]] * 5
            + [
                [format_line(values[:-1])],
                [format_line([*values, ""])],
                [lines[-1]],
                [" "],
            ]
        )
    return (
        rng.choice(["", BYTE_ORDER_MARK])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_ledger_files(rng: random.Random) -> list[tuple]:
    columns = ["document_no", "line_no", "material_id", "posted_at", "amount"]
    headers = [columns] * 60 + [
        columns[1:],
        columns[:3],
        [*columns, "amount"],
        [*columns, "#"],
        [*columns, "note"],
    ] * 3
    return [
        (
            f"ledger/z_posting/{'_.f'[index % 3]}{index}.csv",
            "z_posting",
            rng.choice(LOAD_TIMES),
            _generate_csv_content(rng, header),
        )
        for index, header in enumerate(headers)
    ]


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    files = []
    for folder in (
        "z_date",
        "z_material",
        "z_prfcent",
        "z_prodgrp",
        "z_material/archive",
        "Z_MATERIAL",
    ):
        expected_columns = list(
            DIMENSIONS.get(folder, DIMENSIONS["z_material"]).columns
        )
        for schema_change in [[]] * 5 + [["extra"], ["#"], [expected_columns[0]], None]:
            columns = (
                expected_columns[:-1]
                if schema_change is None
                else expected_columns + schema_change
            )
            files.append(
                (
                    folder,
                    rng.choice(["csv", "CSV"]),
                    _generate_csv_content(rng, rng.sample(columns, len(columns))),
                )
            )
        files += [files[-9]] * 7
    plant_columns = ["plant cd", "Plant Name", "Floor area m²", "opened", "Maß"]
    files += [
        ("Z-Plant", "csv", _generate_csv_content(rng, rng.sample(plant_columns, size)))
        for size in (1, 2, 2, 3, 4, 5, 5)
    ]
    files += [
        ("Z-Plant", "csv", text)
        for text in ("plant cd,PLANT_CD\n1,2", "plant cd,\n1,2", "plant cd,opened\n,")
    ]
    files += [
        ("z_material", "csv", text)
        for text in ("", "", BYTE_ORDER_MARK, " \t\r\n\n  ", "é" * 2047 + ";;;,,,,")
    ]
    files += [
        ("z_material", "csv.tmp", files[20][2]),
        ("Z-Plant (old)", "txt", "notes"),
    ]

    records = [
        {
            "material_id": "007",
            "material_desc": ' grün "1/2" ',
            "standard_price": 3,
            "pack_size": 6,
            "blocked": True,
        },
        {
            "blocked": None,
            "Material_Id": "other",
            "standard_price": 1.5e3,
            "nested": {"material_id": "x"},
        },
        {},
    ]
    payload = json.dumps(records, indent=2)
    valid_json = [
        payload,
        json.dumps(records * 2),
        BYTE_ORDER_MARK + payload + "\n",
        "[]",
    ]
    invalid_json = [
        "",
        payload[:-1],
        payload[:60],
        payload + "x",
        payload + payload,
        json.dumps(records[0]),
        "null",
        "[{'a': 1}]",
    ]
    mixed_type_json = [
        json.dumps([records[0], element])
        for element in (1, None, "", "text", [], [records[0]])
    ]
    files += [
        ("z_material", rng.choice(["json", "JSON"]), text)
        for text in valid_json + invalid_json + mixed_type_json
    ]
    files.append(("z_date", "json", payload))
    return [
        (
            f"landing/{folder}/file_{index}.{extension}",
            folder,
            rng.choice(LOAD_TIMES),
            content,
        )
        for index, (folder, extension, content) in enumerate(files)
    ]
