"""Tests that merge results are unaffected by batching, input order, replays and interruptions."""

from datetime import timedelta

from pyspark.sql.functions import col, month

from shelfcast.functions.retail import HOLDOUT_START
from shelfcast.plans import features, ingestion
from shelfcast.plans.feature_refresh import append_features
from shelfcast.plans.panel_refresh import WeeklyPanelStore
from shelfcast.plans.price_refresh import PriceStore
from shelfcast.queries import exchange_sql, incremental_sql
from shelfcast.schemas import EXPORT_LINES, PRICE_JOIN_KEYS
from tests.comparison import assert_tables_equal, run_sql, collect_column
from tests.made_up import SERIES, format_export_line, frame
from tests.stopping import snapshot_file_stats, stopped_while_writing


def test_every_line_is_header_valid_or_rejected_after_rerun(odd, output):
    lines_df = odd.export_lines()
    ingestion.ingest_exports(lines_df.filter("line_id < 100"), output)
    for _ in range(2):
        valid_df = ingestion.ingest_exports(lines_df, output)
    assert_tables_equal(valid_df, run_sql(odd.folder, exchange_sql.INGEST_WEEKLY_CSV))
    headers_df = lines_df.filter(col("line_text").startswith(",id,"))
    rejected_df = ingestion.rejected_lines(odd.spark, output).read()
    assert_tables_equal(
        rejected_df.drop("reason").union(headers_df),
        lines_df.join(valid_df, "line_id", "left_anti"),
    )


def test_malformed_lines_report_rejection_reason(spark):
    valid_line = format_export_line(
        0, [*SERIES[0], 101, 6, "2016-06-03", 0, 0, 0, "NA", 5, "", "", 0, 1.5]
    )
    # Synthetic malformed variants of the valid line.
    expected_reasons = {
        valid_line: None,
        None: "empty line",
        valid_line + ',"open': "broken quoting",
        valid_line + ",": "not 19 fields",
        valid_line.replace("06-03", "06-31"): "invalid date_max",
        valid_line.replace("1.5", "cheap"): "invalid sell_price",
        valid_line.replace(",5,", ",None,"): "missing sales_sum",
    }
    lines_df = frame(
        spark,
        EXPORT_LINES,
        [(i, "f.csv", text) for i, text in enumerate(expected_reasons)],
    )
    assert collect_column(ingestion.parse_lines(lines_df), "reason", "line_id") == list(
        expected_reasons.values()
    )


def test_exports_merge_out_of_order_and_after_interruption(odd, output):
    lines_df = odd.export_lines()
    is_newer = col("file_name").contains("06-20")
    ingestion.merge_exports(lines_df.filter(is_newer & (col("line_id") < 120)), output)
    with stopped_while_writing("merged_files"):
        ingestion.merge_exports(lines_df.filter(~is_newer), output)
    merged_df = ingestion.merge_exports(lines_df, output)
    assert_tables_equal(merged_df, run_sql(odd.folder, exchange_sql.MERGE_SNAPSHOTS))

    stats_before_rerun = snapshot_file_stats(output)
    ingestion.merge_exports(lines_df, output)
    assert snapshot_file_stats(output) == stats_before_rerun


def test_late_arriving_price_updates_do_not_overwrite_newer_ones(odd, output):
    price_store = PriceStore(odd.prices(), output)
    updates_df = odd.price_updates()
    is_newer = month("changed_at") > 3
    price_store.merge(updates_df.filter(is_newer))
    before_interruption = price_store.current().toArrow()
    with stopped_while_writing(".revised"):
        price_store.merge(updates_df.filter(~is_newer))
    assert_tables_equal(price_store.current(), before_interruption)

    for batch_df in (updates_df.filter(~is_newer), updates_df):
        price_store.merge(batch_df)
        assert_tables_equal(
            price_store.current(), run_sql(odd.folder, incremental_sql.UPSERT_PRICES)
        )
    null_key_df = updates_df.subtract(updates_df.dropna(subset=PRICE_JOIN_KEYS))
    assert_tables_equal(price_store.rejected.read(), null_key_df)


def test_panel_refresh_matches_full_rebuild(odd, output):
    panel_store = WeeklyPanelStore(odd.calendar(), output, odd.wide_sales())
    reports_df = odd.reports()
    panel_store.merge(reports_df.filter("report_id >= 200"))
    before_interruption = panel_store.table.read().toArrow()
    with stopped_while_writing(".revised"):
        panel_store.merge(reports_df.filter("report_id < 200"))
    assert_tables_equal(panel_store.table.read(), before_interruption)

    expected = run_sql(odd.folder, incremental_sql.REFRESH_WEEKLY_PANEL)
    for batch_df in (reports_df.filter("report_id < 200"), reports_df):
        panel_store.merge(batch_df)
        assert_tables_equal(panel_store.table.read(), expected)


def test_single_report_rewrites_only_one_period(odd, output):
    report_df = (
        odd.reports().dropna().filter("d = 'd_28'").orderBy("report_id").limit(1)
    )
    panel_store = WeeklyPanelStore(odd.calendar(), output, odd.wide_sales())
    panel_store.merge(report_df)
    assert odd.spark.read.parquet(f"{panel_store.table.path}/*.revised").count() == 1


def test_incremental_feature_appends_match_single_append(odd, output):
    weekly_df = odd.weekly()
    batch_cutoff = HOLDOUT_START + timedelta(weeks=3)
    history = append_features(
        features.before(weekly_df, HOLDOUT_START), output
    ).toArrow()
    history_file_stats = snapshot_file_stats(output)
    new_weeks_df = features.filter_from_cutoff(weekly_df, HOLDOUT_START)
    append_features(features.before(new_weeks_df, batch_cutoff), output)
    with stopped_while_writing(".added"):
        append_features(new_weeks_df, output)
    features_df = append_features(new_weeks_df, output)

    expected_appended = run_sql(odd.folder, incremental_sql.APPEND_WEEKLY_FEATURES)
    assert_tables_equal(
        features.filter_from_cutoff(features_df, HOLDOUT_START), expected_appended
    )
    assert_tables_equal(features.before(features_df, HOLDOUT_START), history)
    assert history_file_stats < snapshot_file_stats(output)
