"""DuckDB SQL for Kruskal-Wallis tests, autocorrelation and seasonal decomposition."""

from shelfcast.queries.preparation_sql import EVENT_1_FLAG, EVENT_2_FLAG, UNPIVOT_DAYS


def _kruskal_wallis_sql(source_sql: str, factors: list[str], by: str = "") -> str:
    """Build SQL for the Kruskal-Wallis H statistic of ``x`` and its p-value for each factor.

    DuckDB has no chi-squared survival function, so the p-value is computed as a sum of Poisson
    terms plus, for odd degrees of freedom, a normal tail probability. That tail is approximated
    by integrating Craig's formula with the midpoint rule.
    """
    level_exprs = ", ".join(f"{name}::VARCHAR" for name in factors)
    return f"""
    WITH cases AS (
        SELECT {by} x, unnest({factors}) AS factor, unnest([{level_exprs}]) AS level FROM ({source_sql})
    ), ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {by} factor, x)::DOUBLE AS t,
            rank() OVER (PARTITION BY {by} factor ORDER BY x) + (t - 1) / 2 AS r
        FROM cases WHERE x IS NOT NULL
    ), levels AS (
        SELECT {by} factor, level, count(*) AS m, sum(r) AS rank_sum, sum(t * t - 1) AS ties
        FROM ranked GROUP BY ALL
    ), tests AS (
        SELECT {by} factor, sum(m)::DOUBLE AS size, count(*) AS groups,
            CASE WHEN groups > 1 AND sum(ties) < size ** 3 - size THEN greatest(0,
                (12 / (size * (size + 1)) * fsum(rank_sum ** 2 / m) - 3 * (size + 1))
                / (1 - sum(ties) / (size ** 3 - size))
            ) END AS statistic
        FROM levels GROUP BY {by} factor
    )
    SELECT {by} factor, coalesce(size, 0)::BIGINT AS n, coalesce(groups, 0) AS k, statistic,
        CASE WHEN statistic = 0 THEN 1 WHEN statistic > 0 THEN
            coalesce(list_sum([
                exp(a * ln(statistic / 2) - statistic / 2 - lgamma(a + 1))
                FOR a IN [(groups - 1) / 2 - j FOR j IN generate_series(1, (groups - 1) // 2)]
            ]), 0)
            + (1 - groups % 2) * list_avg([
                exp(-statistic / 2 / sin((j + 0.5) * pi() / 40000) ** 2) FOR j IN range(20000)
            ])
        END AS pvalue
    FROM (SELECT DISTINCT {by} factor FROM cases) LEFT JOIN tests USING ({by} factor)"""


def _autocorrelation_sql(by: str) -> str:
    return f"""
    WITH centred AS (
        SELECT {by}, row_number() OVER (w ORDER BY date_max) AS t, count(*) OVER w AS n,
            sum(sales_sum) - avg(sum(sales_sum)) OVER w AS x
        FROM weekly_sales GROUP BY {by}, date_max WINDOW w AS (PARTITION BY {by})
    ), shifted AS (
        SELECT {by}, n, x AS later,
            unnest(generate_series(0, least(ceil(10 * log10(n))::BIGINT, n // 2)))::INT AS lag,
            t AS later_t
        FROM centred
    ), ratios AS (
        SELECT {by}, lag, n, sum(later * x) / nullif(sum(later * later), 0) AS acf
        FROM (SELECT *, later_t - lag AS t FROM shifted) LEFT JOIN centred USING ({by}, n, t)
        GROUP BY ALL
    )
    SELECT *, CASE WHEN lag = 0 THEN 0 * acf ELSE 1.959964 * sqrt((2 * sum(acf * acf) OVER (
        PARTITION BY {by} ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 1) / n) END AS band
    FROM ratios"""


def _decomposition_sql(
    totals_sql: str, by: str, time_col: str, period: int, remove: str, status: str
) -> str:
    half_window = period // 2
    weighted_sum = " + ".join(
        f"lag(observed, {offset}) OVER w * {0.5 if abs(offset) == half_window and period % 2 == 0 else 1}"
        for offset in range(-half_window, half_window + 1)
    )
    return f"""
    WITH trended AS (
        SELECT *, (row_number() OVER w - 1) % {period} AS phase, {status} AS status,
            CASE WHEN status = 'ok' THEN ({weighted_sum})::DOUBLE / {period} END AS trend
        FROM ({totals_sql}) WINDOW whole AS (PARTITION BY {by}), w AS (whole ORDER BY {time_col})
    ), phases AS (
        SELECT {by}, phase, avg(observed {remove} trend) AS effect,
            effect {remove} avg(effect) OVER (PARTITION BY {by}) AS seasonal
        FROM trended GROUP BY {by}, phase
    )
    SELECT {by}, {time_col}, observed, trend, seasonal,
        observed {remove} trend {remove} seasonal AS resid, status
    FROM trended JOIN phases USING ({by}, phase)"""


def _sales_totals_sql(by: str) -> str:
    return f"SELECT {by}, date_max, sum(sales_sum)::BIGINT observed FROM weekly_sales GROUP BY ALL"


KRUSKAL_WALLIS = _kruskal_wallis_sql(
    "SELECT *, sales_sum AS x FROM weekly_sales",
    ["id", "item_id", "dept_id", "cat_id", "store_id"],
    by="state_id,",
)

# Append a placeholder row with a null x so each factor gets a result row even if the table is empty.
KRUSKAL_WALLIS_REVENUE = _kruskal_wallis_sql(
    """SELECT *, round_even(sales_sum * sell_price * 100, 0) + 0 AS x FROM weekly_sales
    UNION ALL BY NAME SELECT NULL AS x""",
    ["state_id", "cat_id", "dept_id", "store_id"],
)

KRUSKAL_CALENDAR_EFFECTS = _kruskal_wallis_sql(
    f"""SELECT item_id, CASE WHEN wday IS NOT NULL THEN sales END AS x, wday AS weekday,
        {EVENT_1_FLAG} + {EVENT_2_FLAG} > 0 AS event, CASE state_id
        WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi ELSE 0 END AS snap
    FROM ({UNPIVOT_DAYS}) LEFT JOIN retail_calendar USING (d)""",
    ["weekday", "event", "snap"],
    by="item_id,",
)

AUTOCORRELATION = _autocorrelation_sql("state_id, cat_id")

SIGNIFICANT_LAGS = f"""
SELECT dept_id, lag, count(*) AS n_series, count(*) FILTER (abs(acf) > band) AS n_significant,
    avg(acf) AS mean_acf
FROM ({_autocorrelation_sql("dept_id, id")}) WHERE lag > 0 AND acf IS NOT NULL GROUP BY ALL"""

SEASONAL_DECOMPOSE = _decomposition_sql(
    _sales_totals_sql("state_id, cat_id"),
    "state_id, cat_id",
    "date_max",
    period=12,
    remove="/",
    status="""CASE WHEN count(*) OVER whole < 24 THEN 'too_short'
        WHEN min(observed) OVER whole <= 0 THEN 'not_positive' ELSE 'ok' END""",
)

SERIES_DECOMPOSE_ADDITIVE = _decomposition_sql(
    _sales_totals_sql("id"),
    "id",
    "date_max",
    period=12,
    remove="-",
    status="CASE WHEN count(*) OVER whole < 24 THEN 'too_short' ELSE 'ok' END",
)

_STORE_DAILY_SALES = f"""
SELECT store_id, d[3:]::INT AS day_number, coalesce(sum(sales), 0)::BIGINT AS observed
FROM ({UNPIVOT_DAYS}) GROUP BY ALL"""

STORE_WEEKDAY_DECOMPOSE = f"""
SELECT * EXCLUDE (status)
FROM ({_decomposition_sql(_STORE_DAILY_SALES, "store_id", "day_number", 7, "-", "'ok'")})"""

UNUSUAL_STORE_DAYS = f"""
SELECT store_id, day_number, observed, trend + seasonal AS expected,
    (resid - median(resid) OVER store) / greatest(1, 1.4826 * mad(resid) OVER store) AS score
FROM ({STORE_WEEKDAY_DECOMPOSE}) WINDOW store AS (PARTITION BY store_id)
QUALIFY abs(score) > 3.5"""
