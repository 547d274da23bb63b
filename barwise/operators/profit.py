"""Perfect-foresight profit bounds per ticker, trading one share.

The bounds with a fee and with at most k round trips are dynamic programmes over the
date-ordered closes.  Each ticker's closes are gathered into one sorted array (a daily
series is bounded by its calendar) and folded by Spark's ``aggregate`` higher-order
function, so the whole computation stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import series_window


def _sorted_closes(panel: DataFrame, price: str, key: str, order: str) -> DataFrame:
    return panel.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(order, price))), lambda x: x[price]).alias("_p")
    )


def max_profit_with_fee(panel: DataFrame, fee: float = 0.001, price: str = "close", key: str = "ticker",
                        order: str = "date") -> DataFrame:
    """Best total of ``sell - buy - fee`` over non-overlapping round trips; 0 if none helps.

    State after each close: ``cash`` (no share held) and ``hold`` (one share held),
    ``cash = max(cash, hold + p - fee)`` and ``hold = max(hold, cash - p)``.
    """
    if fee < 0:
        raise ValueError(f"fee must be >= 0, got {fee}")
    closes = _sorted_closes(panel, price, key, order)
    init = F.struct(F.lit(0.0).alias("cash"), (-F.col("_p")[0]).alias("hold"))

    def step(acc: Column, p: Column) -> Column:
        cash = F.greatest(acc["cash"], acc["hold"] + p - fee)
        return F.struct(cash.alias("cash"), F.greatest(acc["hold"], cash - p).alias("hold"))

    return closes.select(key, F.aggregate("_p", init, step)["cash"].alias("profit"))


def max_profit_k_trades(panel: DataFrame, k: int = 2, price: str = "close", key: str = "ticker",
                        order: str = "date") -> DataFrame:
    """Best total of ``sell - buy`` over at most ``k`` round trips, no fee; 0 for k = 0.

    State: ``buy[j]`` and ``sell[j]``, the best cash holding one share during, or after,
    the (j+1)-th round trip.  Each close moves every state from the previous day's
    states: ``buy[j] = max(buy[j], sell[j-1] - p)``, ``sell[j] = max(sell[j], buy[j] + p)``.
    """
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    if k == 0:
        return panel.select(key).distinct().withColumn("profit", F.lit(0.0))
    closes = _sorted_closes(panel, price, key, order)
    neg_inf = F.lit(float("-inf"))
    init = F.struct(
        F.array_repeat(neg_inf, k).alias("buy"), F.array_repeat(F.lit(0.0), k).alias("sell")
    )

    def step(acc: Column, p: Column) -> Column:
        buy, sell = acc["buy"], acc["sell"]
        new_buy = F.transform(
            buy, lambda b, i: F.greatest(b, F.when(i == 0, F.lit(0.0)).otherwise(sell[i - 1]) - p)
        )
        new_sell = F.transform(sell, lambda s, i: F.greatest(s, buy[i] + p))
        return F.struct(new_buy.alias("buy"), new_sell.alias("sell"))

    final = F.aggregate("_p", init, step)
    return closes.select(key, F.greatest(F.array_max(final["sell"]), F.lit(0.0)).alias("profit"))


def max_profit_unlimited(panel: DataFrame, price: str = "close", key: str = "ticker",
                         order: str = "date") -> DataFrame:
    """Sum of all positive close-to-close changes; 0 for a single row."""
    gain = F.greatest(F.col(price) - F.lag(price).over(series_window(key, order)), F.lit(0.0))
    return panel.select(key, gain.alias("_gain")).groupBy(key).agg(
        F.coalesce(F.sum("_gain"), F.lit(0.0)).alias("profit")
    )
