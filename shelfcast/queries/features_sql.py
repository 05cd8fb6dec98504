"""DuckDB SQL for the feature queries, plus SQL fragments shared with other modules."""

from shelfcast.plans.training import FEATURES
from shelfcast.queries.preparation_sql import UNPIVOT_DAYS

IS_TRAIN = "date_max < DATE '2016-04-24'"
SPLIT_EXPR = f"CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END"
PRICED_PERIODS = "SELECT DISTINCT * FROM weekly_sales WHERE sell_price IS NOT NULL"
LOG_EXPRS = ", ".join(
    f"CASE WHEN {name} + 0.01::DOUBLE > 0 THEN ln({name} + 0.01::DOUBLE) END AS {name}_log"
    for name in ("sales_sum", "sales_min", "sales_mean", "sales_max")
)
STATE_BENEFIT_DAYS_EXPRS = ", ".join(
    f"CASE WHEN state_id = '{state.upper()}' THEN snap_{state}_sum ELSE 0 END AS snap_{state}_sum"
    for state in ("ca", "tx", "wi")
)

_ENCODED_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id")
_SERIES_WINDOW_SOURCE = "(SELECT DISTINCT * FROM weekly_sales) WINDOW w AS (PARTITION BY id ORDER BY date_max)"


def _rolling_stats_sql(column: str, size: int) -> str:
    over_clause = f"OVER (w ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
    return ", ".join(
        f"""CASE WHEN count({column}) {over_clause} >= 2 THEN {statistic}({column}::DOUBLE) {over_clause}
        ELSE 0 END AS rolling_{statistic}_{column}_{size}"""
        for statistic in ("avg", "median")
    )


def _feature_table_sql(partition_by: str, fitted_on: str) -> str:
    rank_joins = "".join(f"""
        LEFT JOIN (
            SELECT {name}, rank() OVER (ORDER BY round(avg(sales_sum_log), 9)) AS {name}_rank
            FROM logged WHERE {fitted_on} AND sales_sum_log IS NOT NULL GROUP BY {name}
        ) USING ({name})""" for name in _ENCODED_COLUMNS)
    return f"""
    WITH logged AS (SELECT *, {LOG_EXPRS} FROM ({PRICED_PERIODS}))
    SELECT id, {", ".join(f"{name}_rank::DOUBLE AS {name}" for name in _ENCODED_COLUMNS)},
        state_id, wm_yr_wk, month, date_max, {STATE_BENEFIT_DAYS_EXPRS},
        sales_mean, sales_sum, sales_max, sales_min, event_sum, sell_price,
        sales_sum_log, sales_min_log, sales_mean_log, sales_max_log, 1 AS sold,
        coalesce(sell_price / nullif(lag(sell_price) OVER w, 0) - 1, 0) AS sell_price_pct_change,
        lag(sales_min_log) OVER w AS sales_min_log_1_lag,
        lag(sales_mean_log) OVER w AS sales_mean_log_1_lag,
        lag(sales_max_log) OVER w AS sales_max_log_1_lag,
        lag(sales_sum_log) OVER w AS sales_sum_log_1_lag,
        {_rolling_stats_sql("sales_sum_log", 4)}, {SPLIT_EXPR} AS split
    FROM logged p {rank_joins}
    WINDOW w AS (PARTITION BY {partition_by} ORDER BY date_max, id)"""


_CONSECUTIVE_KEYS = "p.item_id, p.dept_id, p.cat_id, p.store_id"

BUILD_FEATURES = _feature_table_sql(f"{_CONSECUTIVE_KEYS}, month", fitted_on="true")
LEAK_FREE_FEATURES = _feature_table_sql(_CONSECUTIVE_KEYS, fitted_on=IS_TRAIN)
FEATURES_WITH_TRAIN_ENCODINGS = _feature_table_sql(
    f"{_CONSECUTIVE_KEYS}, month", fitted_on=IS_TRAIN
)

LAG_FEATURES = f"""
SELECT id, date_max, lag(sales_sum) OVER w AS sales_sum_1_lag,
    lag(sales_mean) OVER w AS sales_mean_1_lag, lag(sell_price) OVER w AS sell_price_1_lag,
    lag(sales_sum, 4) OVER w AS sales_sum_4_lag, lead(sales_sum) OVER w AS sales_sum_1_lead
FROM {_SERIES_WINDOW_SOURCE}"""

DIFF_FEATURES = f"""
SELECT id, date_max, sales_sum - lag(sales_sum) OVER w AS sales_sum_1_diff,
    sales_mean - lag(sales_mean) OVER w AS sales_mean_1_diff,
    sell_price - lag(sell_price) OVER w AS sell_price_1_diff,
    sales_sum - lag(sales_sum, 12) OVER w AS sales_sum_12_diff
FROM {_SERIES_WINDOW_SOURCE}"""

ROLLING_WEEKLY_FEATURES = f"""
SELECT id, date_max, {_rolling_stats_sql("sales_sum", 4)}, {_rolling_stats_sql("sales_mean", 12)} FROM {_SERIES_WINDOW_SOURCE}"""

PRICE_PCT_CHANGE = """
SELECT *, filled_price / nullif(lag(filled_price) OVER later, 0) - 1 AS sell_price_pct_change
FROM (
    SELECT store_id, item_id, wm_yr_wk, last_value(sell_price IGNORE NULLS) OVER w AS filled_price
    FROM (SELECT DISTINCT * FROM sell_prices)
    WINDOW w AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
) WINDOW later AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)"""

DAILY_FEATURES = f"""
SELECT id, d[3:]::INT AS day_number, sales,
    CASE WHEN sales >= 0 THEN ln(sales + 0.01::DOUBLE) END AS sales_log,
    lag(sales, 7) OVER w AS sales_7_lag, {_rolling_stats_sql("sales", 28)}
FROM ({UNPIVOT_DAYS}) WINDOW w AS (PARTITION BY id ORDER BY d[3:]::INT)"""

RANK_ENCODE = f"""
SELECT column_name, agg, category, agg_value,
    CASE WHEN agg_value IS NOT NULL THEN rank() OVER (
        PARTITION BY column_name, agg ORDER BY round(agg_value, 9) NULLS LAST
    ) END::DOUBLE AS rank
FROM (
    SELECT column_name, category, sum(sales_sum)::DOUBLE AS sum, avg(sales_sum) AS mean,
        max(sales_sum)::DOUBLE AS max, stddev_samp(sales_sum) AS std
    FROM weekly_sales UNPIVOT (category FOR column_name IN ({", ".join(_ENCODED_COLUMNS)})) GROUP BY ALL
) UNPIVOT INCLUDE NULLS (agg_value FOR agg IN (sum, mean, max, std))"""

APPLY_SAVED_ENCODING = f"""
SELECT id, date_max, {", ".join(_ENCODED_COLUMNS)} FROM ({LEAK_FREE_FEATURES}) WHERE split = 'test'"""

RANKS_BY_SPLIT = f"""
SELECT split, column_name, category,
    rank() OVER (
        PARTITION BY split, column_name ORDER BY round(avg(sales_sum_log), 9)
    )::DOUBLE AS rank
FROM (SELECT *, {LOG_EXPRS}, {SPLIT_EXPR} AS split FROM ({PRICED_PERIODS}))
UNPIVOT (category FOR column_name IN ({", ".join(_ENCODED_COLUMNS)}))
WHERE sales_sum_log IS NOT NULL GROUP BY split, column_name, category"""

ENCODING_DRIFT = f"""
SELECT column_name, count(*) AS n_recent, count(*) - count(saved) AS n_unseen,
    nullif(corr(recent, saved), 'NaN') AS rank_correlation
FROM (
    SELECT column_name, category, max(rank) FILTER (split = 'train') AS saved,
        max(rank) FILTER (split = 'test') AS recent
    FROM ({RANKS_BY_SPLIT}) GROUP BY ALL
) WHERE recent IS NOT NULL GROUP BY ALL"""

TRAINING_FRAME = f"""
SELECT id, date_max, split, {", ".join(FEATURES)}, sales_sum_log, sales_sum
FROM ({BUILD_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"""

FEATURE_NULL_COUNTS = f"""
SELECT split, column_name, n_rows - n_present AS n_null, n_rows, coalesce(kept, 0) AS n_complete
FROM (
    SELECT split, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (id, split)))
    FROM ({BUILD_FEATURES}) GROUP BY split
) UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (split, n_rows))))
LEFT JOIN (SELECT split, count(*) AS kept FROM ({TRAINING_FRAME}) GROUP BY split) USING (split)"""


def correlation_pairs_sql(source_sql: str, columns: list[str], by: str = "") -> str:
    """Build SQL for the rounded Pearson correlation of each ordered pair of columns.

    If given, ``by`` must end with a comma.
    """
    column_structs = ", ".join(
        f"{{'name': '{name}', 'x': {name}::DOUBLE}}" for name in columns
    )
    return f"""
    SELECT {by} a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
        CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x)
            AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
        THEN round_even(corr(a.x, b.x), 3) END AS correlation
    FROM (
        SELECT {by} a, unnest(cells) AS b
        FROM (SELECT {by} [{column_structs}] AS cells, unnest(cells) AS a FROM {source_sql})
    ) GROUP BY ALL"""


FEATURE_CORR_MATRIX = correlation_pairs_sql(
    f"(FROM ({TRAINING_FRAME}) WHERE split = 'train')", [*FEATURES, "sales_sum_log"]
)
