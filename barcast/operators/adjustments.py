"""Back-adjustment of as-traded bars for splits and dividends, giving the continuous prices that indicators assume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    last,
    lit,
    product,
)

from barcast.schemas import BAR_KEY, PRICE_COLUMNS


def back_adjust(bars: DataFrame) -> DataFrame:
    """Back-adjust deduplicated bars to each ticker's latest share basis and add the two adjustment factors.

    `split_factor` is the product of all later split ratios. `price_factor` also adjusts for each later dividend as a
    fraction of the previous close, unless that fraction is unknown or not between 0 and 1. Recorded corporate actions
    are applied whether or not the prices reflect them, and invalid values are scaled like any others.
    """

    def over_preceding_rows(value: Column, order: Column) -> Column:
        return value.over(
            Window.partitionBy("ticker")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def product_of_later_rows(value: Column) -> Column:
        return coalesce(
            over_preceding_rows(product(value), desc("trade_date")), lit(1.0)
        )

    split_ratio = expr("if(stock_splits > 0, stock_splits, 1)")
    prev_close = over_preceding_rows(
        last(expr("if(close_price > 0, close_price, NULL)"), True), asc("trade_date")
    )
    with_dividend_factor = bars.withColumn(
        "unpaid", 1 - col("dividends") * split_ratio / prev_close
    )
    dividend_factor = expr("if(unpaid > 0 AND unpaid < 1, unpaid, 1)")
    factors = {
        "split_factor": product_of_later_rows(split_ratio),
        "price_factor": product_of_later_rows(dividend_factor / split_ratio),
    }
    return with_dividend_factor.withColumns(factors).selectExpr(
        *BAR_KEY,
        *(f"{price} * price_factor AS {price}" for price in PRICE_COLUMNS),
        "volume * split_factor AS volume",
        "try_divide(dividends, split_factor) AS dividends",
        "stock_splits",
        *factors,
    )


def reconcile(
    provider_bars: DataFrame, exchange_bars: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile two sources' deduplicated, adjusted bars per ticker, using only days with a positive close.

    Sources may adjust to different base dates, so returns are compared instead of prices. `gap` is the relative change
    in the ratio of the two closes between consecutive common days. A gap above `tolerance` counts as a mismatch.
    """

    def select_closes(bars: DataFrame, alias: str) -> DataFrame:
        return bars.filter("close_price > 0").select(
            *BAR_KEY, col("close_price").alias(alias)
        )

    joined = select_closes(provider_bars, "provided").join(
        select_closes(exchange_bars, "traded"), list(BAR_KEY), "full"
    )
    prev_ratio = "lag(traded / provided) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY trade_date)"
    gaps = joined.selectExpr(
        "*", f"round(abs(try_divide(traded / provided, {prev_ratio}) - 1), 9) AS gap"
    )
    return gaps.groupBy("ticker").agg(
        expr("count(provided, traded) AS common_days"),
        count_if(isnull("traded")).alias("provider_only_days"),
        count_if(isnull("provided")).alias("exchange_only_days"),
        count_if(col("gap") > tolerance).alias("disagreeing_moves"),
        F.max("gap").alias("worst_gap"),
        expr(
            "max(if(gap IS NULL, NULL, struct(gap, trade_date))).trade_date AS worst_date"
        ),
    )
