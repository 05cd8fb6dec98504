"""DuckDB SQL for the expected output of the merge and streaming queries once all input is processed."""

from shelfcast.queries.features_sql import (
    FEATURES_WITH_TRAIN_ENCODINGS,
    LOG_EXPRS,
    PRICED_PERIODS,
)
from shelfcast.queries.preparation_sql import (
    ALL_IDS_NOT_NULL,
    ID_COLUMNS,
    LATEST_REPORTS,
    PERIOD_COLUMNS,
    REPORTED_PERIODS,
    UNPIVOT_DAYS,
)

UPSERT_PRICES = """
WITH winners AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, update_id FROM price_updates
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY changed_at DESC, update_id DESC
    ) = 1
)
SELECT * FROM winners WHERE sell_price IS NOT NULL
UNION ALL
SELECT DISTINCT *, NULL FROM sell_prices ANTI JOIN winners USING (store_id, item_id, wm_yr_wk)"""

REFRESH_WEEKLY_PANEL = f"""
WITH reported AS ({LATEST_REPORTS})
SELECT {PERIOD_COLUMNS}
FROM (FROM reported UNION ALL FROM ({UNPIVOT_DAYS}) ANTI JOIN reported USING ({ID_COLUMNS}, d))
JOIN retail_calendar USING (d) GROUP BY ALL"""

APPEND_WEEKLY_FEATURES = (
    f"SELECT * FROM ({FEATURES_WITH_TRAIN_ENCODINGS}) WHERE split = 'test'"
)

STREAM_LAND_DAILY_SALES = f"""
SELECT DISTINCT report_id, {ID_COLUMNS}, d, sales, date::DATE AS date, wm_yr_wk
FROM daily_sales JOIN retail_calendar USING (d) WHERE {ALL_IDS_NOT_NULL}"""

STREAM_WEEKLY_ROLLUP = REPORTED_PERIODS

STREAM_FEED_HEALTH = f"""
SELECT store_id, reported_at::DATE AS report_date, count(*) AS n_reports,
    count(*) FILTER (NOT ({ALL_IDS_NOT_NULL})) AS n_null_id,
    count(*) FILTER (sales IS NULL) AS n_null_sales,
    count(*) FILTER (date IS NULL) AS n_unknown_day,
    count(*) FILTER (reported_at::DATE - date::DATE > 1) AS n_late
FROM (SELECT DISTINCT * FROM daily_sales) LEFT JOIN retail_calendar USING (d)
WHERE store_id IS NOT NULL GROUP BY ALL"""

STREAM_PRICED_SALES = f"""
SELECT store_id, cat_id, wm_yr_wk, coalesce(sum(sales), 0)::BIGINT AS units,
    coalesce(sum(sales * sell_price), 0) AS revenue,
    coalesce(sum(sales) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM ({LATEST_REPORTS}) JOIN retail_calendar USING (d)
LEFT JOIN ({UPSERT_PRICES}) USING (store_id, item_id, wm_yr_wk) GROUP BY ALL"""

STREAM_NEXT_PERIOD_FEATURES = f"""
SELECT id, date_max AS last_date, y AS last_sales_sum_log,
    CASE WHEN count(y) OVER recent >= 2 THEN avg(y) OVER recent ELSE 0 END AS rolling_avg,
    CASE WHEN count(y) OVER recent >= 2 THEN median(y) OVER recent ELSE 0 END AS rolling_median,
    sell_price AS last_price,
    coalesce(sell_price / nullif(lag(sell_price) OVER w, 0) - 1, 0) AS sell_price_pct_change
FROM (SELECT *, {LOG_EXPRS}, sales_sum_log AS y FROM ({PRICED_PERIODS}))
WINDOW w AS (PARTITION BY id ORDER BY date_max), recent AS (w ROWS 3 PRECEDING)
QUALIFY lead(date_max) OVER w IS NULL"""
