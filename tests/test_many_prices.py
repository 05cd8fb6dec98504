"""Tests the sort-free join for large price tables by forcing that code path on small data."""

from shelfcast.operators.prices import join_prices
from shelfcast.sources.workspace import materialize
from tests.comparison import assert_tables_equal

JOIN_KEY_EXPRS = [
    "string(nullif(id % 3, 0)) AS store_id",
    "string(nullif(id % 5, 0)) AS item_id",
    "nullif(id % 7, 0) AS wm_yr_wk",
]


def test_joins_duplicate_missing_and_null_prices_without_sort(spark, deal_out, capsys):
    price_ids_df = spark.range(420).filter("id % 105 < 80 AND id % 15 != 1")
    prices_df = materialize(
        price_ids_df.selectExpr(
            *JOIN_KEY_EXPRS, "double(nullif(id % 105 % 4, 1)) AS sell_price"
        )
    )
    sales_df = spark.range(210).selectExpr("id", *JOIN_KEY_EXPRS)
    expected_df = join_prices(sales_df, prices_df)
    deal_out(100)
    joined_df = join_prices(sales_df, prices_df)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.count("Exchange ") == 2
    assert_tables_equal(joined_df, expected_df)
