"""Whether one classifier is really better than another on the same rows.

Bootstrap draws score both models on the same rows, drawn with replacement.
Each drawn row adds 1, 0 or -1 to the difference in correct predictions, so
its distribution over all draws follows from three counts. They come from one
pass over the predictions, and the distribution is computed exactly. No draw
is simulated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def difference_interval(rows: int, wins: int, losses: int, tail: float = 0.025) -> tuple[int, int]:
    """The ``tail`` and ``1 - tail`` quantiles of wins minus losses over all draws of ``rows`` rows.

    The sum's characteristic function is a power of one row's; a Fourier
    transform turns it into probabilities. They are kept for 20 standard
    deviations around the mean, so time grows with the square root of ``rows``.
    """
    win, loss = wins / rows, losses / rows
    deviation = np.sqrt(rows * max(0.0, win + loss - (win - loss) ** 2))
    width = 1 << int(np.ceil(np.log2(40 * deviation + 64)))
    angle = 2j * np.pi * np.fft.fftfreq(width)
    one_row = 1 + win * np.expm1(angle) + loss * np.expm1(-angle)
    around_mean = one_row**rows * np.exp(-angle * (wins - losses))
    reached = np.cumsum(np.fft.fftshift(np.fft.fft(around_mean).real / width))
    low, high = np.searchsorted(reached, [tail, 1 - tail]) - width // 2 + wins - losses
    return int(low), int(high)


@F.pandas_udf(StructType().add("low", DoubleType()).add("high", DoubleType()))
def _interval(rows: pd.Series, wins: pd.Series, losses: pd.Series) -> pd.DataFrame:
    bounds = [difference_interval(*counts) for counts in zip(rows, wins, losses)]
    return 100.0 * pd.DataFrame(bounds, columns=["low", "high"], dtype="float64").div(rows.to_numpy(), axis=0)


def compare_predictions(predicted: DataFrame, by: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Accuracy of each challenger against the published model, with a 95% bootstrap interval.

    ``predicted`` holds ``label``, ``pred`` and ``published_pred`` per
    challenger and row; labels are not null. All figures are in percent of
    the rows. ``better`` is true if the whole interval lies above 0.
    """
    right, published_right = F.col("pred").eqNullSafe(F.col("label")), F.col("published_pred").eqNullSafe(F.col("label"))
    counts = predicted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(right).alias("right"), F.count_if(published_right).alias("published_right"),
        F.count_if(right & ~published_right).alias("wins"), F.count_if(~right & published_right).alias("losses"),
    )
    shares = counts.select(
        *by, "posts", (100.0 * F.col("right") / F.col("posts")).alias("accuracy"),
        (100.0 * F.col("published_right") / F.col("posts")).alias("published_accuracy"),
        _interval("posts", "wins", "losses").alias("interval"),
    )
    return shares.select(
        *by, "posts", "accuracy", "published_accuracy", (F.col("accuracy") - F.col("published_accuracy")).alias("difference"),
        "interval.low", "interval.high", (F.col("interval.low") > 0).alias("better"),
    )
