"""DuckDB SQL for the baseline forecast queries."""

from shelfcast.queries.features_sql import IS_TRAIN, PRICED_PERIODS, SPLIT_EXPR
from shelfcast.queries.profiles_sql import auto_bin_histogram_sql

BASELINE_FORECAST_METRICS = f"""
WITH predicted AS (
    SELECT store_id, sales_sum, [lag(y) OVER w, avg(y) OVER recent, median(y) OVER recent] AS logs
    FROM (SELECT *, ln(sales_sum + 0.01::DOUBLE) AS y FROM ({PRICED_PERIODS}) WHERE sales_sum >= 0)
    WINDOW w AS (PARTITION BY id ORDER BY date_max),
        recent AS (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER w > 2 AND NOT {IS_TRAIN}
)
SELECT store_id, method, count(*) AS n, avg(error) AS mean_error, avg(error * error) AS mse,
    sqrt(mse) AS rmse
FROM (
    SELECT store_id, unnest(['last', 'rolling_avg', 'rolling_median']) AS method,
        sales_sum - (exp(unnest(logs)) - 0.01) AS error
    FROM predicted
) GROUP BY store_id, method"""

_NAIVE_FORECAST_ERRORS = f"""
SELECT {SPLIT_EXPR} AS split,
    sales_sum - lag(sales_sum) OVER (PARTITION BY id ORDER BY date_max) AS value
FROM ({PRICED_PERIODS})"""

BASELINE_RESIDUAL_HISTOGRAM = f"""
SELECT split, bin, bin_lo, bin_hi, n AS n_rows FROM ({auto_bin_histogram_sql(_NAIVE_FORECAST_ERRORS, "split")})"""
