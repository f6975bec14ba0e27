"""Career averages with bootstrap intervals.

Resampling a batter's innings needs only how often each score occurred, out or
not out. Those counts are merged before any shuffle, and there are only as many
as different scores, however long a career or however many rows one batter has.
Each resample is then one multinomial draw over these counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "batsman string, innings bigint, dismissals bigint, batting_average double, lower_bound double, upper_bound double"


def resampled_bounds(runs: np.ndarray, outs: np.ndarray, times: np.ndarray, level: float, resamples: int,
                     rng: np.random.Generator) -> tuple[float, float]:
    """Quantiles of the average over resampled careers; infinite where too many have no dismissal."""
    innings = times.sum()
    draws = rng.multinomial(innings, times / innings, size=resamples)
    dismissals = draws @ outs
    averages = np.sort(np.where(dismissals > 0, (draws @ runs) / np.maximum(dismissals, 1), np.inf))
    tail = (1 - level) / 2
    return tuple(float(averages[min(int(q * resamples), resamples - 1)]) for q in (tail, 1 - tail))


def career_average_intervals(stg_batting: DataFrame, level: float = 0.95, resamples: int = 2000, seed: int = 1) -> DataFrame:
    """innings, dismissals, average and its interval for each batter across teams.

    Equal rows count once. Rows without batter or runs are left out. A NULL
    bound stands for infinity. Draws depend on ``seed`` and the batter alone, so
    equal rows in any order give equal bounds.
    """
    rows = stg_batting.distinct().where("batsman IS NOT NULL AND runs IS NOT NULL")
    scores = rows.groupBy("batsman", "runs", F.coalesce("is_out", F.lit(False)).alias("out")).agg(F.count("*").alias("times"))
    dismissals = F.sum(F.when(F.col("out"), F.col("times")).otherwise(0))
    careers = scores.groupBy("batsman").agg(
        F.sum("times").alias("innings"), dismissals.alias("dismissals"),
        (F.sum(F.col("runs") * F.col("times")) / F.nullif(dismissals, F.lit(0))).alias("batting_average"),
        F.array_sort(F.collect_list(F.struct("runs", "out", "times"))).alias("scores"))

    def bounds(batches):
        for batch in batches:
            found = []
            for name, career in zip(batch["batsman"].to_pylist(), batch["scores"]):
                runs, outs, times = (career.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                rng = np.random.default_rng([seed, zlib.crc32(name.encode())])
                found.append(resampled_bounds(runs, outs, times, level, resamples, rng))
            lower, upper = ([None if np.isinf(pair[k]) else pair[k] for pair in found] for k in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(lower, pa.float64()), pa.array(upper, pa.float64())],
                                             names=[*batch.schema.names[:4], "lower_bound", "upper_bound"])

    return careers.mapInArrow(bounds, RESULT)
