"""DuckDB SQL for the individual pipeline step queries."""

from shelfcast.plans.training import FEATURES
from shelfcast.queries import features_sql as features
from shelfcast.queries.exchange_sql import SNAPSHOT_WEEKLY_BY_STATE
from shelfcast.queries.preparation_sql import (
    ENRICH_DAILY_SALES,
    ID_COLUMNS,
    WEEKLY_ROLLUP,
)
from shelfcast.queries.profiles_sql import NUMERIC_COLUMNS, auto_bin_histogram_sql

PRICE_SNAPSHOT = "SELECT * FROM sell_prices"

STORED_BENEFIT_STATES = SNAPSHOT_WEEKLY_BY_STATE

SAVED_ENCODINGS = f"""
SELECT column_name, category, rank FROM ({features.RANKS_BY_SPLIT}) WHERE split = 'train'"""

IDS_AND_NUMBERS = f"SELECT {ID_COLUMNS}, {', '.join(NUMERIC_COLUMNS)} FROM weekly_sales"

CATEGORY_TOTALS = """
SELECT cat_id, date_max, sum(sales_sum)::BIGINT AS sales_sum FROM weekly_sales GROUP BY ALL"""

CHART_ROWS = """
SELECT * EXCLUDE (id, snap_ca_sum, snap_tx_sum, snap_wi_sum)
    RENAME (cat_id AS category, date_max AS date, sales_sum AS sales)
FROM weekly_sales"""

REPORTS_WITH_CALENDAR = ENRICH_DAILY_SALES

REPORT_EVENT_FLAGS = f"""
SELECT report_id, d, sales, event_type_1, event_type_2 FROM ({ENRICH_DAILY_SALES})"""

REPORT_DATES = f"SELECT report_id, d, date FROM ({ENRICH_DAILY_SALES})"

PRICED_REPORTS = f"""
SELECT DISTINCT report_id, store_id, item_id, wm_yr_wk, sales, sell_price
FROM ({ENRICH_DAILY_SALES}) LEFT JOIN sell_prices USING (store_id, item_id, wm_yr_wk)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL"""

FILLED_REPORTS = """
SELECT report_id, coalesce(COLUMNS(* EXCLUDE (report_id, sales, reported_at)), 'None'),
    coalesce(sales, 0) AS sales
FROM daily_sales"""

OWN_BENEFIT_DAYS = f"SELECT id, date_max, state_id, {features.STATE_BENEFIT_DAYS_EXPRS} FROM weekly_sales"

PRICED_ROWS = "SELECT *, 1 AS sold FROM weekly_sales WHERE sell_price IS NOT NULL"

COMPLETE_WEEKLY_ROWS = "SELECT * FROM weekly_sales WHERE COLUMNS(*) IS NOT NULL"

SPLIT_ROWS = (
    f"SELECT id, date_max, sales_sum, {features.SPLIT_EXPR} AS split FROM weekly_sales"
)

LOG_SALES = f"SELECT id, date_max, {features.LOG_EXPRS} FROM weekly_sales"

TYPICAL_SALES = f"""
SELECT id, exp(avg(sales_sum_log)) - 0.01 AS typical_sales FROM ({LOG_SALES}) GROUP BY id"""

ROUNDED_MEANS = (
    "SELECT id, date_max, round_even(sales_mean, 3) AS sales_mean FROM weekly_sales"
)

BEST_WEEKS = """
SELECT id, date_max, sales_sum FROM weekly_sales ORDER BY sales_sum DESC, date_max, id LIMIT 5"""

ALL_PERIODS = (
    f"SELECT * EXCLUDE (sell_price) FROM weekly_sales UNION ALL ({WEEKLY_ROLLUP})"
)

PANEL_PRICE_CHANGES = """
SELECT *, sell_price_filled / nullif(lag(sell_price_filled) OVER later, 0) - 1
    AS sell_price_pct_change
FROM (
    SELECT id, date_max, sell_price, last_value(sell_price IGNORE NULLS) OVER w AS sell_price_filled
    FROM (SELECT DISTINCT * FROM weekly_sales) WINDOW w AS (PARTITION BY id ORDER BY date_max)
) WINDOW later AS (PARTITION BY id ORDER BY date_max)"""

SAME_MONTH_MEANS = f"""
SELECT id, date_max, rolling_avg_sales_sum_log_4 FROM ({features.BUILD_FEATURES})"""

SAME_MONTH_MEDIANS = f"""
SELECT id, date_max, rolling_median_sales_sum_log_4 FROM ({features.BUILD_FEATURES})"""

ENCODED_ROWS = (
    f"WITH ranks AS (FROM ({features.RANK_ENCODE}) WHERE agg = 'sum') SELECT id, date_max, "
    + ", ".join(
        f"(SELECT rank FROM ranks WHERE column_name = '{name}' AND category = w.{name}) AS {name}"
        for name in ("item_id", "dept_id", "cat_id", "store_id")
    )
    + " FROM weekly_sales w"
)

PRICE_HISTOGRAM = auto_bin_histogram_sql(
    "SELECT state_id, sell_price AS value FROM weekly_sales", "state_id"
)

PRICE_SALES_DENSITY = """
SELECT state_id,
    least(19, coalesce(floor((sell_price - p) * 20 / nullif(p_range, 0)), 0))::INT AS price_bin,
    least(19, coalesce(floor((sales_sum - s) * 20 / nullif(s_range, 0)), 0))::INT AS sales_bin,
    p + price_bin * p_range / 20 AS price_lo, s + sales_bin * s_range / 20 AS sales_lo,
    count(*) AS n
FROM (
    SELECT *, min(sell_price) OVER w AS p, max(sell_price) OVER w - p AS p_range,
        min(sales_sum) OVER w AS s, max(sales_sum) OVER w - s AS s_range
    FROM weekly_sales WHERE sell_price IS NOT NULL WINDOW w AS (PARTITION BY state_id)
) GROUP BY ALL"""

_LAG_FORECASTS = f"""
SELECT *, sales_sum::DOUBLE AS actuals, exp(sales_sum_log_1_lag) - 0.01 AS predictions,
    actuals - predictions AS error
FROM ({features.TRAINING_FRAME})"""

LAG_RESIDUALS = (
    f"SELECT id, date_max, split, actuals, predictions, error FROM ({_LAG_FORECASTS})"
)

LAG_METRICS = f"""
SELECT split, count(*) AS n_rows, avg(error * error) AS mse, sqrt(mse) AS rmse,
    1 - avg((sales_sum_log - sales_sum_log_1_lag) ** 2) / var_pop(sales_sum_log) AS r2_log
FROM ({_LAG_FORECASTS}) GROUP BY split"""

LAG_FORECAST_REPORT = f"""
SELECT id, date_max AS date, actuals, predictions, error, {", ".join(FEATURES)}
FROM ({_LAG_FORECASTS}) WHERE split = 'test'"""
