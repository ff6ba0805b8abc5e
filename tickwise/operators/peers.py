"""The symbols whose daily returns move most closely with each symbol's own.

Correlations need every pair of symbols, but no pair becomes a row. Symbols are dealt into
blocks of bounded size, and one task compares two blocks with a few matrix products over the
calendar. Only each symbol's best partners leave the task. The number of pairs grows with
the listed symbols squared, not with the length of their history or the number of news.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.prices import by_symbol
from tickwise.session import checkpoint

# Symbols in a block: about 15 MB of returns for 14 years of trading days.
BLOCK = 500
LEAST_SHARED = 250
SCHEMA = "symbol string, peer string, shared_days long, correlation double"
# Correlations that differ by less than rounding errors count as tied.
DECIMALS = 12


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Returns by symbol and day, NaN where a symbol has none."""
    out = np.full((len(rows), len(days)), np.nan)
    for place, (own_days, returns) in enumerate(zip(rows["days"], rows["returns"])):
        out[place, np.searchsorted(days, own_days)] = returns
    return out


def correlations(left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlation of each row of ``left`` with each of ``right``.

    The correlation is NaN for pairs with fewer than ``least`` shared days or a constant side.
    """
    there, also = ~np.isnan(left), ~np.isnan(right)
    a, b = np.where(there, left, 0.0), np.where(also, right, 0.0)
    there, also = there.astype(float), also.astype(float)
    shared = there @ also.T
    n = np.maximum(shared, 1)
    sum_a, sum_b = a @ also.T, there @ b.T
    square_a, square_b = (a * a) @ also.T, there @ (b * b).T
    spread_a, spread_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
    # Rounding can leave a little spread in constant returns, and hide it in nearly constant ones.
    doubtful = (shared >= least) & ((spread_a <= 1e-9 * square_a) | (spread_b <= 1e-9 * square_b))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    for i, j in np.argwhere(doubtful):
        both = ~np.isnan(left[i]) & ~np.isnan(right[j])
        x, y = left[i][both], right[j][both]
        varied = x.min() < x.max() and y.min() < y.max()
        found[i, j] = np.corrcoef(x, y)[0, 1] if varied else np.nan
    found[shared < least] = np.nan
    return shared.astype(np.int64), np.clip(found, -1, 1).round(DECIMALS)


def _best(names: np.ndarray, others: np.ndarray, shared: np.ndarray, found: np.ndarray, most: int) -> pd.DataFrame:
    """For each of ``names``, its ``most`` best partners among ``others``, which are in order."""
    order = np.argsort(-found, axis=1, kind="stable")[:, :most]
    own = np.repeat(np.arange(len(names)), order.shape[1])
    other = order.ravel()
    keep = ~np.isnan(found[own, other])
    own, other = own[keep], other[keep]
    return pd.DataFrame({"symbol": names[own], "peer": others[other], "shared_days": shared[own, other],
                         "correlation": found[own, other]})


def correlated_peers(bars: DataFrame, most: int = 5, least_shared: int = LEAST_SHARED, block: int = BLOCK) -> DataFrame:
    """Each symbol's ``most`` best correlated partners, with rank, shared days and correlation.

    Takes complete bars, each once. A return compares a close with the one of the bar before. Pairs count if
    both have returns on ``least_shared`` days and neither side is constant on them. Ties go to the
    first partner in code point order.
    """
    returns = bars.select("symbol", "date", (F.try_divide(F.col("close"), F.lag("close").over(by_symbol())) - 1).alias("return"))
    series = returns.filter("return is not null").groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return"))).alias("series"))
    series = checkpoint(series.filter(F.size("series") >= least_shared).select(
        "symbol", F.col("series.day").alias("days"), F.col("series.return").alias("returns")))
    blocks = max(math.ceil(series.count() / block), 1)

    # Each block meets every other and itself once: the pair's key is (smaller, larger).
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.col("other")
    dealt = series.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumns({"low": F.least("block", other), "high": F.greatest("block", other)}).drop("other")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        # Python compares strings by code point.
        pair = pair.sort_values("symbol")
        low, high = int(pair["low"].iloc[0]), int(pair["high"].iloc[0])
        days = np.unique(np.concatenate(pair["days"].to_list()))
        left, right = pair[pair["block"] == low], pair[pair["block"] == high]
        names, others = left["symbol"].to_numpy(object), right["symbol"].to_numpy(object)
        if not len(names) or not len(others):
            return pd.DataFrame(columns=["symbol", "peer", "shared_days", "correlation"])
        shared, found = correlations(_matrix(left, days), _matrix(right, days), least_shared)
        if low == high:
            # One half holds for both directions, so that both rows of a pair agree exactly.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
            return _best(names, others, shared, found, most)
        return pd.concat([_best(names, others, shared, found, most), _best(others, names, shared.T, found.T, most)])

    candidates = dealt.groupBy("low", "high").applyInPandas(compare, SCHEMA)
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("symbol", "rank", "peer", "shared_days", "correlation")
