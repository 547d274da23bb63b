"""Daily bars streamed as they load, turned into running return statistics per ticker.

Bars arrive in load order.  Per ticker a bar is accepted only when its date is later
than the last accepted date; anything else is late, dropped and counted.  Each accepted
bar after the first gives a log return against the previous accepted close.  The state
per ticker is the last accepted date and close, whatever the length of its history.  A
micro-batch writes only its own returns and late counts, and the statistics are taken from
all that were written.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barwise.functions.columns import nan_to_null

RETURN_SCHEMA = "ticker STRING, ret DOUBLE, late_rows BIGINT"
EPOCH = datetime.date(1970, 1, 1)


def _days(values: pd.Series) -> np.ndarray:
    return np.array([(d - EPOCH).days for d in values], dtype=np.int64)


def _accept(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["loaded_at", "date", "close"], ascending=[True, True, False], kind="mergesort")
    last_day, last_close = state.get if state.exists else (np.iinfo(np.int64).min, None)
    days = _days(pdf["date"])
    # A row is accepted when its date beats every earlier row's date: rejected rows are
    # never later than the last accepted one, so the running maximum is the last accepted date.
    accepted = days > np.maximum.accumulate(np.concatenate([[last_day], days]))[:-1]
    closes = pdf["close"].to_numpy(dtype=float)[accepted]
    if len(closes):
        state.update((int(days[accepted][-1]), float(closes[-1])))
    chain = closes if last_close is None else np.concatenate([[last_close], closes])
    returns = np.log(chain[1:] / chain[:-1]).tolist()
    late = int((~accepted).sum())
    yield pd.DataFrame({"ticker": key[0], "ret": [None, *returns], "late_rows": [late] + [0] * len(returns)})


def accepted_returns(bars: DataFrame) -> DataFrame:
    """``ticker, ret, late_rows`` of a stream of bars: one row per return, and one per ticker and
    micro-batch without a return that counts its late bars.

    Rows without a positive close are skipped (and not counted as late).  Within a
    micro-batch rows are taken in order of ``loaded_at``, then date, then larger close.
    """
    close = nan_to_null(F.col("close"))
    usable = bars.select("ticker", "date", close.alias("close"), "loaded_at").filter(
        F.col("close").isNotNull() & (F.col("close") > 0)
    )
    return usable.groupBy("ticker").applyInPandasWithState(
        _accept, RETURN_SCHEMA, "last_day BIGINT, last_close DOUBLE", "append", GroupStateTimeout.NoTimeout
    )


def bar_return_stats(returns: DataFrame) -> DataFrame:
    """``ticker, n_returns, mean, std, median, late_rows`` of all rows that :func:`accepted_returns` gave."""
    return returns.groupBy("ticker").agg(
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("mean"),
        F.stddev_samp("ret").alias("std"),
        F.median("ret").alias("median"),
        F.sum("late_rows").alias("late_rows"),
    )
