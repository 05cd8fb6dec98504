"""DuckDB SQL for the data preparation queries, plus SQL fragments shared with other modules."""

ID_COLUMNS = "id, item_id, dept_id, cat_id, store_id, state_id"
ALL_IDS_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in ID_COLUMNS.split(", ")
)

EVENT_1_FLAG = "(coalesce(event_type_1, 'None') <> 'None')::INT"
EVENT_2_FLAG = "(coalesce(event_type_2, 'None') <> 'None')::INT"

SALES_STATISTICS = """
    avg(sales) AS sales_mean, coalesce(sum(sales), 0)::BIGINT AS sales_sum,
    max(sales) AS sales_max, min(sales) AS sales_min"""

PERIOD_COLUMNS = f"""
    {ID_COLUMNS}, wm_yr_wk, month, max(date::DATE) AS date_max, sum(snap_ca)::BIGINT AS snap_ca_sum,
    sum(snap_tx)::BIGINT AS snap_tx_sum, sum(snap_wi)::BIGINT AS snap_wi_sum,
    {SALES_STATISTICS}, sum({EVENT_1_FLAG} + {EVENT_2_FLAG})::BIGINT AS event_sum"""

LATEST_REPORTS = f"""
SELECT {ID_COLUMNS}, d, sales FROM daily_sales WHERE {ALL_IDS_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY {ID_COLUMNS}, d ORDER BY reported_at DESC, report_id DESC) = 1"""

UNPIVOT_DAYS = f"""
SELECT {ID_COLUMNS}, d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$')))"""

WEEKLY_ROLLUP = f"""
SELECT {PERIOD_COLUMNS} FROM ({UNPIVOT_DAYS}) JOIN retail_calendar USING (d) GROUP BY ALL"""

PREPARE_WEEKLY = f"""
SELECT periods.*, sell_price
FROM ({WEEKLY_ROLLUP}) periods LEFT JOIN sell_prices USING (store_id, item_id, wm_yr_wk)"""

REPORTED_PERIODS = f"""
SELECT {PERIOD_COLUMNS} FROM ({LATEST_REPORTS}) JOIN retail_calendar USING (d) GROUP BY ALL"""

PREPARE_WEEKLY_FROM_REPORTS = f"""
SELECT periods.*, sell_price
FROM ({REPORTED_PERIODS}) periods
LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)"""

WHOLE_WEEK_ROLLUP = f"""
SELECT id, wm_yr_wk, max(date::DATE) AS date_max, count(*) AS n_days, count(sales) AS n_counted,
    sum({EVENT_1_FLAG} + {EVENT_2_FLAG})::BIGINT AS event_sum, {SALES_STATISTICS}
FROM ({UNPIVOT_DAYS}) JOIN retail_calendar USING (d) GROUP BY ALL"""

ENRICH_DAILY_SALES = f"""
SELECT report_id, {ID_COLUMNS}, d, sales, date::DATE AS date, wm_yr_wk, month,
    {EVENT_1_FLAG} AS event_type_1, {EVENT_2_FLAG} AS event_type_2, snap_ca, snap_tx, snap_wi
FROM daily_sales LEFT JOIN retail_calendar USING (d)"""

VALIDATE_RAW_INPUTS = f"""
WITH cells AS (
    SELECT 'sales_wide' AS table_name, count(*) AS n_checked,
        count(*) FILTER (sales IS NULL) AS null_sales,
        count(*) FILTER (sales < 0) AS negative_sales,
        count(*) FILTER (d NOT IN (SELECT d FROM retail_calendar)) AS unknown_day
    FROM ({UNPIVOT_DAYS})
), prices AS (
    SELECT 'sell_prices' AS table_name, count(*) AS n_checked,
        count(*) - count(DISTINCT p) AS repeated_row,
        count(*) FILTER (sell_price IS NULL OR sell_price <= 0) AS bad_price,
        count(*) FILTER (wm_yr_wk NOT IN (SELECT wm_yr_wk FROM retail_calendar)) AS unknown_week,
        count(*) FILTER (NOT EXISTS (
            SELECT 1 FROM sales_wide w WHERE w.store_id = p.store_id AND w.item_id = p.item_id
        )) AS unknown_series
    FROM sell_prices p
), reports AS (
    SELECT 'daily_sales' AS table_name, count(*) AS n_checked,
        count(*) - count(DISTINCT r) AS repeated_row,
        count(*) FILTER (NOT ({ALL_IDS_NOT_NULL})) AS null_id,
        count(*) FILTER (sales IS NULL) AS null_sales,
        count(*) FILTER (d IS NULL OR d NOT IN (SELECT d FROM retail_calendar)) AS unknown_day,
        count(*) FILTER (state_id NOT IN ('CA', 'TX', 'WI')) AS other_state
    FROM daily_sales r
)
""" + " UNION ALL ".join(
    f"""SELECT table_name, check_name, n_checked, n_bad FROM {cte_name}
    UNPIVOT (n_bad FOR check_name IN (COLUMNS(* EXCLUDE (table_name, n_checked))))"""
    for cte_name in ("cells", "prices", "reports")
)

PRICE_COVERAGE = f"""
WITH weeks AS (
    SELECT id, item_id, dept_id, store_id, wm_yr_wk, coalesce(sum(sales), 0) AS total
    FROM ({UNPIVOT_DAYS}) JOIN retail_calendar USING (d) GROUP BY ALL
)
SELECT store_id, dept_id, count(*) AS n_weeks, count(sell_price) AS n_priced,
    count(sell_price) FILTER (total = 0) AS n_priced_unsold,
    count(*) FILTER (sell_price IS NULL AND total > 0) AS n_unpriced_sold,
    sum(total)::BIGINT AS units,
    coalesce(sum(total) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM weeks LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
GROUP BY ALL"""

EXPORT_PREPARATION_STAGES = f"""
WITH daily AS (FROM ({UNPIVOT_DAYS}) LEFT JOIN retail_calendar USING (d)),
staged AS (
    SELECT 'joined' AS stage, state_id, id, sales AS units,
        (event_name_1 IS NOT NULL)::INT + (event_name_2 IS NOT NULL)::INT AS events FROM daily
    UNION ALL SELECT 'cleaned', state_id, id, sales, {EVENT_1_FLAG} + {EVENT_2_FLAG} FROM daily
    UNION ALL SELECT 'weekly', state_id, id, sales_sum, event_sum FROM ({WEEKLY_ROLLUP})
    UNION ALL SELECT 'priced', state_id, id, sales_sum, event_sum FROM ({PREPARE_WEEKLY}))
SELECT stage, state_id, count(id) AS n_rows, count(DISTINCT id) AS n_series,
    coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(events), 0)::BIGINT AS n_events
FROM (SELECT unnest(['joined', 'cleaned', 'weekly', 'priced']) AS stage)
CROSS JOIN (SELECT unnest(['CA', 'TX', 'WI']) AS state_id)
LEFT JOIN staged USING (stage, state_id) GROUP BY ALL"""
