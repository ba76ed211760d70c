"""Test that, with many players, rating iterations neither collect effects to the driver nor reshuffle matchups."""

from pyspark.sql.functions import col, floor, lit, sha2

from scorebox.models.ratings import opponent_adjusted_ratings
from tests.usage import collect_stage_metrics


def test_ratings_at_scale_avoid_driver_collect_and_repeated_shuffles(spark):
    num_players, num_matchups = 20_000, 100_000
    deliveries = spark.range(num_matchups).select(
        sha2((col("id") % num_players).cast("string"), 256).alias("batter_id"),
        sha2(floor(col("id") / 5).cast("string"), 256).alias("bowler_id"),
        lit("middle").alias("phase"),
        lit(1).alias("is_legal"),
        (col("id") % 2).alias("runs_batter"),
    )
    stages = collect_stage_metrics(spark, lambda: opponent_adjusted_ratings(deliveries))
    assert max(stage.resultSize() for stage in stages) < 10 * num_players
    assert sum(stage.shuffleWriteRecords() >= num_matchups for stage in stages) == 3
