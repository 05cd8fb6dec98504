"""DuckDB SQL for the exact profiling queries, plus SQL fragments shared with other modules."""

from shelfcast.queries.features_sql import correlation_pairs_sql
from shelfcast.queries.preparation_sql import ID_COLUMNS, UNPIVOT_DAYS

NUMERIC_COLUMNS = [
    *("wm_yr_wk", "month", "snap_ca_sum", "snap_tx_sum", "snap_wi_sum", "sales_mean"),
    *("sales_sum", "sales_max", "sales_min", "event_sum", "sell_price"),
]

UNPIVOTED_NUMERIC_VALUES = f"""
SELECT state_id, cat_id, store_id, date_max, unnest({NUMERIC_COLUMNS}) AS column_name,
    unnest([{", ".join(NUMERIC_COLUMNS)}]::DOUBLE[]) AS value
FROM weekly_sales"""

UNPIVOTED_REPORT_STRINGS = f"""
SELECT column_name, value FROM daily_sales
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({ID_COLUMNS}, d))"""


def _fixed_width_histogram_sql(
    source_sql: str, width: float, by: str, keys: str, count_alias: str
) -> str:
    return f"""
    SELECT {keys},
        least(greatest(1, ceil((hi - lo) / width)) - 1, floor((value - lo) / width))::BIGINT AS bin,
        lo + width * bin AS bin_lo, count(*) AS {count_alias}
    FROM (
        SELECT *, {width}::DOUBLE AS width, min(value) OVER w AS lo, max(value) OVER w AS hi
        FROM ({source_sql}) WHERE value IS NOT NULL WINDOW w AS (PARTITION BY {by})
    ) GROUP BY ALL"""


def auto_bin_histogram_sql(source_sql: str, by: str) -> str:
    """Build SQL for a per-group histogram of ``value``, deriving the bin count from the data."""
    return f"""
    WITH present AS (FROM ({source_sql}) WHERE value IS NOT NULL), edges AS (
        SELECT {by}, min(value)::DOUBLE AS lo, max(value)::DOUBLE AS hi, count(*) AS n_total,
            nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) AS iqr,
            CASE WHEN hi = lo THEN 1 ELSE ceil(greatest(
                log2(n_total) + 1, least(2 * sqrt(n_total), (hi - lo) * cbrt(n_total) / (2 * iqr))
            )) END::BIGINT AS n_bins
        FROM present GROUP BY {by}
    )
    SELECT {by},
        least(n_bins - 1, floor((value - lo) * n_bins / nullif(hi - lo, 0)))::BIGINT AS bin,
        lo + bin * (hi - lo) / n_bins AS bin_lo, lo + (bin + 1) * (hi - lo) / n_bins AS bin_hi,
        count(*) AS n, n_bins, n_total
    FROM present JOIN edges USING ({by}) GROUP BY ALL"""


NUMERIC_PROFILE = f"""
SELECT state_id, column_name, count(value) AS n, avg(value) AS mean_value,
    median(value) AS median_value, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS std_value
FROM ({UNPIVOTED_NUMERIC_VALUES}) GROUP BY ALL"""

DISTINCT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(DISTINCT [{name}]) AS n_distinct,
    count({name}) < count(*) AS has_null FROM daily_sales"""
    for name in [*ID_COLUMNS.split(", "), "d"]
)

VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS position
FROM ({UNPIVOTED_REPORT_STRINGS}) WHERE value IS NOT NULL GROUP BY column_name, value"""

NULL_COUNTS = """
SELECT state AS state_id, column_name, n_rows, n_rows - n_present AS n_null
FROM (SELECT state_id AS state, count(*) AS n_rows, count(COLUMNS(*)) FROM sales_wide GROUP BY 1)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (state, n_rows))))"""

TOP_CATEGORIES = f"""
SELECT state AS state_id, column_name,
    row_number() OVER (
        PARTITION BY state, column_name ORDER BY sum(sales_sum)::DOUBLE / count(*) DESC, value
    )::INT AS position,
    value, avg(sales_sum) AS weekly_sales_mean
FROM (SELECT *, state_id AS state FROM weekly_sales) UNPIVOT (value FOR column_name IN ({ID_COLUMNS}))
GROUP BY state, column_name, value QUALIFY position <= 5"""

TOP_SELLING_WEEKS = " UNION ALL ".join(
    f"""SELECT store_id, '{direction}' AS direction,
    row_number() OVER (
        PARTITION BY store_id ORDER BY sales_sum {sort_order}, date_max, id
    )::INT AS position, id, date_max, sales_sum, sell_price
    FROM (SELECT DISTINCT * FROM weekly_sales) QUALIFY position <= 5"""
    for direction, sort_order in (("highest", "DESC"), ("lowest", "ASC"))
)

CORR_MATRIX = correlation_pairs_sql(
    "weekly_sales", NUMERIC_COLUMNS, by="state_id, cat_id,"
)

SERIES_CORRELATIONS = """
SELECT id, driver, count(x + y) AS n,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x)
    THEN corr(x, y) END AS correlation
FROM (
    SELECT id, sales_mean AS y, unnest(['sell_price', 'event_sum', 'snap_sum']) AS driver,
        unnest([sell_price, event_sum, CASE state_id WHEN 'CA' THEN snap_ca_sum
            WHEN 'TX' THEN snap_tx_sum WHEN 'WI' THEN snap_wi_sum ELSE 0 END]) AS x
    FROM weekly_sales
) GROUP BY ALL"""

HISTOGRAM_FIXED = _fixed_width_histogram_sql(
    UNPIVOTED_NUMERIC_VALUES,
    0.4,
    "state_id, cat_id, column_name",
    "state_id, cat_id, column_name",
    "n",
)

SALES_HISTOGRAM_BY_CATEGORY = _fixed_width_histogram_sql(
    "SELECT *, sales_sum AS value FROM weekly_sales",
    2.5,
    "state_id",
    "state_id, cat_id",
    "n",
)

CATEGORY_SALES_DISTRIBUTION = _fixed_width_histogram_sql(
    """SELECT state_id, cat_id AS category, date_max, sum(sales_sum)::DOUBLE AS value
    FROM weekly_sales GROUP BY ALL""",
    0.2,
    "state_id",
    "state_id, category",
    "n_dates",
)

HIERARCHY_TOTALS = " UNION ALL ".join(
    f"""SELECT '{product_level}' AS product_level, '{location_level}' AS location_level,
    "{product_level}" AS product, "{location_level}" AS location, date_max, count(*) AS n_rows,
    sum(sales_sum)::BIGINT AS sales_sum, coalesce(sum(sales_sum * sell_price), 0) AS revenue
    FROM (SELECT *, 'all' AS "all" FROM weekly_sales) GROUP BY ALL"""
    for product_level in ("all", "cat_id", "dept_id", "item_id")
    for location_level in ("all", "state_id", "store_id")
    if (product_level, location_level) != ("item_id", "store_id")
)

MEAN_TREND = f"""
SELECT state_id, cat_id, date_max, column_name, count(*) AS n, avg(value) AS mean_value,
    mean_value - 1.959964 * stddev_samp(value) / sqrt(n) AS band_lo,
    mean_value + 1.959964 * stddev_samp(value) / sqrt(n) AS band_hi
FROM ({UNPIVOTED_NUMERIC_VALUES}) WHERE value IS NOT NULL GROUP BY state_id, cat_id, date_max, column_name"""

EVENT_SALES_LIFT = f"""
WITH cells AS (
    SELECT id, state_id, cat_id, sales, weekday, date::DATE AS day,
        list_distinct([event_name_1, event_name_2]) AS names
    FROM ({UNPIVOT_DAYS}) JOIN retail_calendar USING (d) WHERE sales IS NOT NULL),
compared AS (
    SELECT own.*, avg(usual.sales) AS baseline
    FROM cells own JOIN cells usual USING (id, weekday)
    WHERE len(own.names) > 0 AND len(usual.names) = 0 AND abs(own.day - usual.day) <= 28
    GROUP BY ALL)
SELECT state_id, cat_id, event_name, count(*) AS n_cells, sum(sales)::BIGINT AS units,
    sum(baseline) AS baseline_units,
    CASE WHEN sum(baseline) > 1e-6 THEN sum(sales) / sum(baseline) - 1 END AS lift
FROM (SELECT *, unnest(names) AS event_name FROM compared) GROUP BY ALL"""

ZERO_SALES_SPELLS = f"""
WITH cells AS (
    SELECT id, item_id, store_id, sales, date::DATE AS day
    FROM ({UNPIVOT_DAYS}) JOIN retail_calendar USING (d)
    SEMI JOIN (FROM sell_prices WHERE sell_price IS NOT NULL) USING (store_id, item_id, wm_yr_wk)
    WHERE sales IS NOT NULL),
zeros AS (
    SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS run
    FROM cells WHERE sales = 0),
spells AS (
    SELECT id, item_id, store_id, min(day) AS first_date, max(day) AS last_date,
        count(*)::INT AS n_days
    FROM zeros GROUP BY id, item_id, store_id, run HAVING count(*) >= 7),
usual AS (
    SELECT id, avg(sales) AS usual_sales
    FROM cells ANTI JOIN spells ON cells.id = spells.id AND day BETWEEN first_date AND last_date
    GROUP BY id)
SELECT *, n_days * usual_sales AS missed_units FROM spells LEFT JOIN usual USING (id)"""
