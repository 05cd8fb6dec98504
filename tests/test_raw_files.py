"""Tests for raw file ingestion, using synthetic files small enough to verify by hand."""

from shelfcast import cli, schemas
from shelfcast.plans import preparation, raw_files
from shelfcast.sources import runs
from shelfcast.sources.tables import TableReader
from tests.comparison import collect_rows

HEADERS = {
    "sales": ",".join([*schemas.SERIES_IDS, "d_1", "d_2"]),
    "calendar": ",".join(schemas.NAMED_CALENDAR.names),
    "prices": ",".join(schemas.PRICES.names),
}
LINES = {
    "sales": ['"é,_s","é,",d,c,s,CA,3,-1', "b _s,b ,NA,c,s,CA,N/A,4"],
    "calendar": [
        'd_1,2016-01-30,101,Saturday,1,1,"New\nYear",None,,none,1,0,0',
        "d_2,2016-01-31,101,Sunday,2,1,,,,,1,1,0",
    ],
    "prices": ['s,"é,",101,1.25', 's,"é,",101,1.25', "s,b ,101,null"],
}


def write_files(directory, with_rows=True):
    for name, header in HEADERS.items():
        (directory / name).write_text("\n".join([header, *LINES[name] * with_rows, ""]))
    return [str(directory / name) for name in HEADERS]


def test_ingestion_profiles_every_column(spark, tmp_path, output):
    profile_df = raw_files.ingest_raw_files(spark, *write_files(tmp_path), output)
    stats = {
        (table, column): tuple(metrics)
        for table, column, *metrics in profile_df.collect()
    }
    assert len(stats) == 8 + 13 + 4
    assert stats["sales_wide", "item_id"] == (2, 0, 4)
    assert stats["sales_wide", "dept_id"] == (2, 1, 1)
    assert stats["sales_wide", "d_1"] == (2, 1, 3)
    assert stats["sales_wide", "d_2"] == (2, 0, 3)
    assert stats["retail_calendar", "date"] == (2, 0, 20)
    assert stats["retail_calendar", "event_name_1"] == (2, 1, 8)
    assert stats["retail_calendar", "event_type_1"] == (2, 2, 0)
    assert stats["retail_calendar", "event_type_2"] == (2, 1, 4)
    assert stats["sell_prices", "sell_price"] == (3, 1, 2.5)


def test_ingestion_profiles_columns_of_header_only_files(spark, tmp_path, output):
    profile_df = raw_files.ingest_raw_files(
        spark, *write_files(tmp_path, with_rows=False), output
    )
    assert (
        collect_rows(profile_df.drop("table_name", "column_name")) == [(0, 0, 0)] * 25
    )


def test_weekly_panel_builds_from_ingested_tables(spark, tmp_path, output):
    path_args = [
        f"--{name}={path}" for name, path in zip(HEADERS, write_files(tmp_path))
    ]
    cli.main(["ingest-raw", *path_args, "--output", output])
    tables = TableReader(spark, runs.find_latest_run(spark, output, raw_files.RUN_NAME))
    panel = preparation.weekly_panel(
        tables.wide_sales(), tables.calendar(), tables.prices()
    )
    actual = collect_rows(
        panel.select("item_id", "sales_sum", "event_sum", "sell_price")
    )
    assert actual == [("b ", 4, 1, None), ("é,", 2, 1, 1.25), ("é,", 2, 1, 1.25)]
