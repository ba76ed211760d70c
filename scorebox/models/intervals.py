"""Bootstrap confidence intervals for strike rates, resampled at the match level.

Matches with the same runs and balls are interchangeable in a resample, so each career is first reduced to a frequency
table of distinct scores. The game bounds the table's size regardless of match count, and resampling from it is exact.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    pandas_udf,
    sort_array,
    xxhash64,
)

from scorebox.operators.batting import batter_match_totals
from scorebox.operators.leaderboards import MIN_PLAYER_BALLS

RESAMPLES = 1000


def strike_rate_intervals(
    deliveries: DataFrame,
    min_balls: int = MIN_PLAYER_BALLS,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
) -> DataFrame:
    """Return each batter's strike rate with confidence bounds `sr_low` and `sr_high`. Resampling is seeded by batter id."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(seed: int, frequency_table: np.ndarray) -> np.ndarray:
        runs, balls, counts = frequency_table.reshape(-1, 3).T
        num_matches = counts.sum()
        rng = np.random.default_rng(seed % 2**64)
        if num_matches <= 4 * len(counts):
            # With few repeated scores, sampling individual matches is faster and gives the same distribution.
            indices = np.repeat(np.arange(len(counts)), counts)[
                rng.integers(num_matches, size=(num_resamples, num_matches))
            ]
            rates = runs[indices].sum(axis=1) / balls[indices].sum(axis=1)
        else:
            sampled_counts = rng.multinomial(
                num_matches, counts / num_matches, size=num_resamples
            )
            rates = (sampled_counts @ runs) / (sampled_counts @ balls)
        return 100 * np.quantile(rates, quantiles, method="inverted_cdf")

    @pandas_udf("sr_low double, sr_high double")
    def bootstrap_interval_udf(
        seeds: pd.Series, frequency_tables: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(bootstrap_interval, seeds, frequency_tables)),
            columns=["sr_low", "sr_high"],
        )

    match_count = col("count")
    return (
        batter_match_totals(deliveries)
        .where(col("balls_faced") > 0)
        .groupBy("batter_id", "runs", "balls_faced")
        .count()
        .groupBy("batter_id")
        .agg(
            F.sum(match_count).alias("matches"),
            F.sum(match_count * col("balls_faced")).alias("balls"),
            F.sum(match_count * col("runs")).alias("runs"),
            flatten(
                sort_array(collect_list(array("runs", "balls_faced", match_count)))
            ).alias("tally"),
        )
        .where(col("balls") >= min_balls)
        .withColumn("strike_rate", 100 * col("runs") / col("balls"))
        .withColumn("interval", bootstrap_interval_udf(xxhash64("batter_id"), "tally"))
        .select("batter_id", "matches", "balls", "runs", "strike_rate", "interval.*")
    )
