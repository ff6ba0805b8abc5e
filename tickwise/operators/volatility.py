"""Volatility of the next trading day, from a GARCH(1, 1) model for each symbol.

The variance of a day is ``s' = (1 - a - b) * v + a * r * r + b * s``: the long-run variance
``v``, the last squared return and the last variance, weighted. The weights are those under
which the returns seen are likeliest (Bollerslev, 1986).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The weights of the last return and the last variance add up to at most this.
MOST_WEIGHT = 0.999
LEAST_RETURNS = 60
# Standard deviations on each side of the mean that hold 95% of a normal distribution.
RANGE_95 = 1.96
SCHEMA = ("symbol string, returns long, last_date date, last_close double, alpha double, beta double, "
          "log_likelihood double, volatility double, low double, high double")


def likelihoods(squares: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihood of squared returns for each pair of weights, and the next day's variance.

    The days are cut into blocks that are followed side by side. A block first begins with no
    variance; what the one before it leaves is added afterwards, faded by each day.
    """
    n, mean = len(squares), squares.mean()
    length = 8 * math.ceil(math.sqrt(n) / 8)
    blocks = n // length + 1
    seen = np.zeros(blocks * length)
    seen[:n] = squares / mean
    seen = seen.reshape(blocks, length).T[:, :, None]
    variances = np.zeros((length + 1, blocks, len(alpha)))
    for day in range(length):
        np.multiply(beta, variances[day], out=variances[day + 1])
        variances[day + 1] += alpha * seen[day] + (1 - alpha - beta)
    faded = beta ** np.arange(length + 1)[:, None]
    starts = np.ones((blocks, len(alpha)))
    for block in range(1, blocks):
        starts[block] = variances[-1, block - 1] + faded[-1] * starts[block - 1]
    variances += faded[:, None] * starts
    end = n % length
    following = variances[end, -1] * mean
    variances[end:, -1] = 1.0  # no days any more
    days = variances[:-1]
    # In units of their mean the variances of eight days can be multiplied, which saves logarithms.
    logs = np.log(days.reshape(-1, 8, blocks, len(alpha)).prod(axis=1)).sum(axis=(0, 1)) + n * math.log(mean)
    return -0.5 * (logs + (seen / days).sum(axis=(0, 1))), following


def fit_weights(squares: np.ndarray, starts: int = 6, finest: float = 1e-6) -> tuple[float, float, float, float]:
    """The likeliest alpha and beta, their log-likelihood and the next day's variance.

    The likelihood can have several peaks. A grid over all permitted weights finds them, finer where
    the sum of weights nears its limit and where alpha nears 0. From the ``starts`` highest, a search
    moves to better neighbours and halves its step where there are none. Likelihoods are rounded, so
    that among equal weights the first are taken: without alpha, beta makes no difference.
    """
    total = MOST_WEIGHT - np.concatenate([[0], np.geomspace(1e-3, 0.04, 8), np.linspace(0.08, MOST_WEIGHT, 16)])
    share = np.concatenate([[0], np.geomspace(2e-3, 0.04, 8), np.linspace(0.07, 1, 16)])
    grid_alpha = np.outer(total, share)
    grid_beta = total[:, None] - grid_alpha
    found = likelihoods(squares, grid_alpha.ravel(), grid_beta.ravel())[0].round(9).reshape(grid_alpha.shape)
    around = np.lib.stride_tricks.sliding_window_view(np.pad(found, 1, constant_values=-np.inf), (3, 3))
    peaks = np.flatnonzero(found >= around.max(axis=(2, 3)))
    peaks = peaks[np.argsort(-found.ravel()[peaks], kind="stable")[:starts]]
    alpha, beta = grid_alpha.ravel()[peaks], grid_beta.ravel()[peaks]

    # The first move is none, so a place stays unless another is better.
    moves = np.array([(0, 0)] + [(x, y) for x in (-2, -1, 0, 1, 2) for y in (-2, -1, 0, 1, 2) if x or y])
    step, own = np.full(len(peaks), 0.02), np.arange(len(peaks))
    while step.max() > finest:
        near_alpha = np.clip(alpha[:, None] + step[:, None] * moves[:, 0], 0, MOST_WEIGHT)
        near_beta = np.clip(beta[:, None] + step[:, None] * moves[:, 1], 0, MOST_WEIGHT - near_alpha)
        found = likelihoods(squares, near_alpha.ravel(), near_beta.ravel())[0].round(9).reshape(near_alpha.shape)
        best = found.argmax(axis=1)
        alpha, beta = near_alpha[own, best], near_beta[own, best]
        # A gain this small is no reason to go on with the same step.
        step[found[own, best] - found[:, 0] < 1e-5] /= 2
    found, following = likelihoods(squares, alpha, beta)
    top = found.round(9).argmax()
    return float(alpha[top]), float(beta[top]), float(found[top]), float(following[top])


def _forecast(closes: pd.DataFrame) -> tuple | None:
    closes = closes.sort_values("date")
    prices = closes["close"].to_numpy()
    squares = np.diff(np.log(prices)) ** 2
    if len(squares) < LEAST_RETURNS or not squares.any():
        return None
    alpha, beta, likelihood, variance = fit_weights(squares)
    volatility = variance ** 0.5
    low, high = prices[-1] * np.exp([-RANGE_95 * volatility, RANGE_95 * volatility])
    return (closes["symbol"].iloc[0], len(squares), closes["date"].iloc[-1], prices[-1], alpha, beta, likelihood,
            volatility, low, high)


def volatility_forecast(bars: DataFrame) -> DataFrame:
    """Each symbol's volatility on the next day and the range that holds its close with 95% probability.

    Takes complete bars, each once; those whose close isn't above 0 don't count. Symbols with fewer
    than ``LEAST_RETURNS`` returns, or whose price never changed, have no row. One task holds one
    symbol's closes at a time.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(symbols: pd.DataFrame) -> pd.DataFrame:
        row = _forecast(symbols)
        return pd.DataFrame([row] if row else [], columns=names)

    closes = bars.filter(F.col("close") > 0).select("symbol", "date", "close")
    # Closes are few bytes but much work. With a number of its own, Spark doesn't merge the partitions by size.
    partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return closes.repartition(partitions, "symbol").groupBy("symbol").applyInPandas(run, SCHEMA)
