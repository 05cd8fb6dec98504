"""Small retail tables covering edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schemas

FIRST_DAY = date(2016, 1, 30)
EXTRACT_DAYS = 30
CALENDAR_DAYS = 44
DAY_NOT_IN_CALENDAR = 9

# Keyed by day number. Every Tuesday in the extract has an event, so none has a non-event baseline.
_EVENT_NAMES = {
    1: ("Fair", None),
    3: ("Fair", "Fair"),
    16: ('Fête, "big"', "NA"),
    20: (None, ""),
    **dict.fromkeys((4, 11, 18, 25), ("Market", None)),
}

# (item, store, state). The last two items sort differently by code point and by UTF-16 code unit.
_ITEM_LOCATIONS = [
    ("bread", "CA_1", "CA"),
    ("bread", "TX_1", "TX"),
    ("bread ", "CA_1", "CA"),
    ("Bread", "ca_1", "ca"),
    ('12" tray, twin\\', "WI_1", "WI"),
    ("two\r\nlines", "WI_1", "WI"),
    ("NA", "all", "all"),
    ("", "CA_2", "CA"),
    ("a/b=50%", "far", "é/x=1"),
    ("milk", "nowhere", ""),
    ("￮", "TX_1", "TX"),
    ("\U0001f35e", "TX_1", "TX"),
]
SERIES = [
    (f"{item}_{store}", item, f"dept_{i % 3}", f"cat_{i % 2}", store, state)
    for i, (item, store, state) in enumerate(_ITEM_LOCATIONS)
]


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows, with every column nullable."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, with every column nullable."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema.toNullable())


def write_tables(data_dir: Path, with_rows: bool = True) -> str:
    """Write all seven tables to ``data_dir`` as Parquet and return its path."""
    rng = random.Random(7)
    day_columns = [f"d_{n}" for n in range(1, EXTRACT_DAYS + 1)]
    weekly_rows = _generate_weekly_sales(rng)
    tables = {
        "retail_calendar": create_arrow_table(
            _generate_calendar(rng), schemas.NAMED_CALENDAR
        ),
        "sales_wide": create_arrow_table(
            _generate_wide_sales(rng), schemas.wide_sales(day_columns)
        ).select([*schemas.SERIES_IDS, *sorted(day_columns)]),
        "sell_prices": create_arrow_table(_prices(rng), schemas.PRICES),
        "daily_sales": create_arrow_table(
            _generate_daily_reports(rng), schemas.DAILY_REPORTS
        ),
        "price_updates": create_arrow_table(
            _generate_price_updates(rng), schemas.PRICE_UPDATES
        ),
        "weekly_sales": create_arrow_table(weekly_rows, schemas.WEEKLY_PANEL),
        "weekly_csv_lines": create_arrow_table(
            _generate_export_lines(rng, weekly_rows), schemas.EXPORT_LINES
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates and shuffle. One row makes up about a third of the result, creating skew."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_calendar(rng: random.Random) -> list[tuple]:
    rows = []
    for n in range(CALENDAR_DAYS):
        day = FIRST_DAY + timedelta(n)
        event_types = rng.choices(
            [None, "None", "none", "", "Civic"], [6, 2, 1, 1, 2], k=2
        )
        snap_flags = rng.choices([0, 1], k=3)
        event_1, event_2 = zip(_EVENT_NAMES.get(n + 1, (None, None)), event_types)
        date_fields = (str(day), 101 + n // 7, f"{day:%A}", n % 7 + 1, day.month)
        rows.append((f"d_{n + 1}", *date_fields, *event_1, *event_2, *snap_flags))
    del rows[DAY_NOT_IN_CALENDAR - 1]
    return rows


def _generate_wide_sales(rng: random.Random) -> list[tuple]:
    values_by_series = {2: [None], 3: [0], 4: [2**31 - 1, 2**31 - 2]}
    default_values = [None, -2, 0, 0, 0, 1, 2, 3, 9]
    return [
        (*ids, *rng.choices(values_by_series.get(i, default_values), k=EXTRACT_DAYS))
        for i, ids in enumerate(SERIES)
    ]


def _prices(rng: random.Random) -> list[tuple]:
    rows = [
        (store, item, week, rng.choice([None, 0.0, -1.0, 1.25, 2.5, 2.5]))
        for item, store, _ in [*_ITEM_LOCATIONS, ("unlisted", "CA_1", "CA")]
        for week in (*range(101, 108), 999)
        if rng.random() < 0.8
    ]
    return _add_duplicates(rng, rows)


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2016, 3, 1, 23, 30) + timedelta(hours=rng.choice([0, 1, 48, 900]))


def _generate_daily_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id in range(400):
        ids = [None if rng.random() < 0.02 else value for value in rng.choice(SERIES)]
        if rng.random() < 0.05:
            ids[-1] = "tx"
        default_day = f"d_{rng.randint(25, CALENDAR_DAYS + 1)}"
        day = rng.choices(
            [default_day, "d_9", "D_30", "d_30 ", None], [20, 1, 1, 1, 1]
        )[0]
        rows.append(
            (
                report_id,
                *ids,
                day,
                rng.choice([None, -1, 0, 1, 4, 7]),
                _generate_timestamp(rng),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_price_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(120):
        item, store, _ = rng.choice(_ITEM_LOCATIONS)
        key = [
            None if rng.random() < 0.04 else k
            for k in (store, item, rng.randint(104, 109))
        ]
        rows.append(
            (
                update_id,
                *key,
                rng.choice([None, 0.0, 3.0, 4.5]),
                _generate_timestamp(rng),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_weekly_sales(rng: random.Random) -> list[tuple]:
    """Generate weekly sales with constant, short, holdout-only, returns-only and unpriced series."""
    totals_by_series = {2: [5], 3: [0], 8: [-1], 5: range(1, 60)}
    n_weeks_by_series = {6: 3, 7: 1, 9: 6}
    rows = []
    for i, ids in enumerate([*SERIES, ("second id", *SERIES[0][1:])]):
        for weeks_ago in range(n_weeks_by_series.get(i, 70)):
            week_end = date(2016, 6, 24) - timedelta(weeks=weeks_ago)
            total = rng.choice(totals_by_series.get(i, [-1, 0, 0, *range(30)]))
            sales = (total / 7, total, total, min(total, 0))
            if i < 2 and rng.random() < 0.1:
                sales = (None, 0, None, None)
            price = (
                None
                if i == 10
                else rng.choice([None, 0.0, 0.1, 0.1, 0.1, 1.99, 2.5, 2.5])
            )
            snap_days = rng.choices(range(8), k=3)
            if i != 1 or rng.random() < 0.8:
                period = (500 - weeks_ago, week_end.month, week_end)
                rows.append(
                    (*ids, *period, *snap_days, *sales, rng.randint(0, 2), price)
                )
    return _add_duplicates(rng, rows)


def format_export_line(index: int, fields: list | tuple) -> str:
    """Format an index and fields as one CSV record, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow([index, *fields])
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_lines(rng: random.Random, weekly_rows: list[tuple]) -> list[tuple]:
    file_names = [
        "weekly_CA_2016-06-13T02:00:21.csv",
        "weekly_CA_2016-06-20T02:00:11.25.csv",
        "weekly_CA_2016-06-20T02:00:11.3.csv",
        "weekly_ca_2016-06-13T02:00:21.5.csv",
        "weekly_ca_2016-06-13T02:00:21.500.csv",
        "weekly_CA_2016-13-45T02:00:21.csv",
        "weekly_CA_copy.csv",
    ]
    dirty_values = [
        "NA",
        "",
        "3.0",
        "3.5",
        " 3",
        "1e2",
        "yes",
        "2016-02-30",
        "2016-06-03 00:00:00",
    ]
    recent_rows = sorted({row for row in weekly_rows if row[6] > 496}, key=str)
    lines = []
    for file_name in file_names:
        file_lines = [
            "," + ",".join(schemas.WEEKLY_PANEL.names),
            None,
            "",
            '1,"open',
            "x" * 50_000,
        ]
        for index, row in enumerate(rng.choices(recent_rows, k=40)):
            fields = [*row[:-2], index, row[-1]]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
            file_lines.append(
                format_export_line(index, fields)
                + rng.choices(["", ",extra"], [19, 1])[0]
            )
        lines += [(file_name, text) for text in file_lines]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
