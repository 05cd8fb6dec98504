"""Tests for readers, writers, and run and checkpoint directories. Malformed files are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from shelfcast import schemas
from shelfcast.plans import stationarity
from shelfcast.sources import outputs, runs, workspace
from shelfcast.sources.inputs import (
    read_csv_inferred,
    read_export_lines,
    read_table,
    read_wide_sales,
)
from tests.comparison import assert_tables_equal, collect_rows, collect_column
from tests.made_up import frame


def test_csv_round_trip_preserves_values(spark, output):
    texts = [
        "",
        None,
        " ",
        "NA",
        '"',
        '""',
        "a,b",
        "x\\",
        "\\n",
        "\r",
        "a\r\nb",
        "#c",
        "﻿抹茶",
    ]
    numbers = [None, 1e-300, 0.1 + 0.2, -0.0]
    rows = [
        (text, numbers[i % 4], date(2016, 1, i + 1)) for i, text in enumerate(texts)
    ]
    df = frame(spark, "text string, number double, day date", rows)
    assert collect_rows(outputs.write_csv(df, output), "day") == rows


def test_each_state_partition_is_readable_independently(odd, output):
    weekly_df = odd.weekly()
    outputs.write_parquet(weekly_df, output, split_by="state_id")
    for state, n_rows in weekly_df.groupBy("state_id").count().collect():
        state_df = odd.spark.read.parquet(
            outputs.get_partition_path(output, "state_id", state)
        )
        assert collect_rows(state_df.groupBy("state_id").count()) == [(state, n_rows)]


def test_write_fails_if_output_exists(spark, output):
    outputs.write_parquet(spark.range(3), output)
    with pytest.raises(AnalysisException, match="already exists"):
        outputs.write_csv(spark.range(1), output)


def test_find_latest_run_returns_newest_completed_run_with_matching_name(spark, output):
    assert runs.find_latest_run(spark, output, "weekly") is None
    older, newer, incomplete = (runs.new_run_path(output, "weekly") for _ in range(3))
    for path in (older, newer, runs.new_run_path(output, "weekly_CA")):
        runs.mark_complete(spark, path)
    Path(incomplete).mkdir()
    assert runs.find_latest_run(spark, output, "weekly") == newer


def test_csv_reader_matches_columns_by_name_and_drops_index(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_bytes(
        b",SELL_PRICE,wm_yr_wk,item_id,store_id\r\n0,NaN,3.0,NA,s\r\n1,2,4,b ,s\r\n"
    )
    df = read_table(spark, str(path), schemas.PRICES)
    assert collect_rows(df) == [("s", "NA", 3, None), ("s", "b ", 4, 2.0)]
    assert df.count() == 2


@pytest.mark.parametrize(
    "name", ["prices.csv", "part-0.csv", "prices", "prices.parquet"]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_handles_any_file_name_and_line_ending(
    spark, tmp_path, name, line_end
):
    lines = [
        "store_id,item_id,wm_yr_wk,sell_price",
        's,"",3,1.5',
        '"two\nlines",,4,',
        "",
    ]
    (tmp_path / name).write_bytes(line_end.join(lines).encode())
    path = str(tmp_path / name)
    expected = [("s", "", 3, 1.5), ("two\nlines", "", 4, None)]
    assert collect_rows(read_table(spark, path, schemas.PRICES)) == expected
    assert read_csv_inferred(spark, path).dtypes[-1] == ("sell_price", "double")


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    lines = [
        "store_id,item_id,wm_yr_wk,sell_price",
        *(f's,"",{n},1.5' for n in range(200)),
    ]
    (tmp_path / "prices.csv").write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    unsplit_df, split_df = (
        read_table(session, str(tmp_path), schemas.PRICES, m) for m in (True, False)
    )
    assert collect_rows(split_df) == collect_rows(unsplit_df)
    assert split_df.select(spark_partition_id()).distinct().count() > 1


def test_saved_stationarity_results_reload_with_all_id_columns(odd, output):
    report = stationarity.stationarity_report(odd.weekly(), output)
    run_path = runs.find_latest_run(odd.spark, output, "stationarity")
    assert_tables_equal(
        stationarity.stationarity_report(odd.weekly(), output, run_path), report
    )


def test_panel_round_trips_through_partitioned_csv(odd, output):
    weekly_df = odd.weekly()
    outputs.write_csv(weekly_df, output, split_by="state_id")
    assert_tables_equal(read_table(odd.spark, output, schemas.WEEKLY_PANEL), weekly_df)


def test_malformed_csv_field_error_reports_column_and_value(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("store_id,item_id,wm_yr_wk,sell_price\ns,a,3,cheap\n")
    with pytest.raises(
        SparkRuntimeException, match="sell_price holds 'cheap', which is no double"
    ):
        read_table(spark, str(path), schemas.PRICES).collect()


def test_wide_csv_accepts_any_day_columns_and_reports_malformed_values(spark, tmp_path):
    header = ",".join([*schemas.SERIES_IDS, "d_10", "d_2", "d_1"])
    ids = "a,b,c,d,e,f"
    (tmp_path / "good.csv").write_text(f"{header}\n{ids},-3.0,NA,7\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n{ids},1,2.5,7\n")
    valid_df = read_wide_sales(spark, str(tmp_path / "good.csv"))
    assert collect_rows(valid_df.select("d_1", "d_2", "d_10")) == [(7, None, -3)]
    with pytest.raises(SparkRuntimeException, match="d_2 holds '2.5', which is no int"):
        read_wide_sales(spark, str(tmp_path / "bad.csv")).collect()


def test_rejects_csv_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("store_id,item_id,wm_yr_wk,sell_price\ns,a,3,1\n")
    (tmp_path / "b.csv").write_text("item_id,store_id,wm_yr_wk,sell_price\nb,s,3,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, str(tmp_path), schemas.PRICES).collect()


def test_parquet_schema_error_reports_missing_or_mistyped_columns(odd, output):
    with pytest.raises(
        schemas.SchemaError, match="lacks required columns: update_id, changed_at"
    ):
        read_table(odd.spark, odd.path("sell_prices"), schemas.PRICE_UPDATES)
    prices = odd.prices()
    outputs.write_parquet(
        prices.withColumn("wm_yr_wk", prices.wm_yr_wk.cast("string")), output
    )
    with pytest.raises(schemas.SchemaError, match="wm_yr_wk is string, not bigint"):
        read_table(odd.spark, output, schemas.PRICES)


def test_schema_inference_ignores_missing_value_tokens(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(",whole,part.of,words,blank\n0,1,2,3,\n1,NA,2.5,x,None\n")
    df = read_csv_inferred(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert collect_rows(df, "words") == [(1, 2.0, "3", None), (None, 2.5, "x", None)]


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    name = "weekly CA+TX.csv"
    lines = [f"line {n}" for n in range(300)]
    (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines_df = read_export_lines(session, str(tmp_path))
    assert collect_rows(lines_df) == [
        (n, name, text) for n, text in enumerate(lines, start=1)
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    measured = workspace.measure(frame(spark, "text string", [("abc",), (None,)]))
    assert (measured.n_rows, measured.n_bytes) == (2, 2 * 16 + 3)
    assert collect_column(measured.frame, "text") == [None, "abc"]
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(checkpoint_dir in path for path in measured.frame.inputFiles())


def test_size_estimate_includes_arrays_and_structs(spark):
    df = frame(
        spark,
        "spans array<struct<n:int,text:string>>",
        [([(1, "abc")] * 100,), (None,)],
    )
    assert workspace.measure(df).n_bytes == (8 + 24 + 100 * (16 + 8 + 8 + 3)) + (8 + 8)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
