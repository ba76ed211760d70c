"""Player identity resolution and profiling. There is no player table: ids and names are denormalized on deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from scorebox.functions.measures import alias_columns, sum_columns
from scorebox.operators.components import connected_components
from scorebox.operators.skew import find_hot_keys, salted_join
from scorebox.operators.totals import unpivot_by_role, union_tables
from scorebox.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error below 1%.
SKETCH_SIZE_LOG2 = 14
HOT_BATTER_MIN_SHARE = 0.001


def player_name_history(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """List each player id's names with their date ranges. The latest is current, with ties going to the smallest name."""
    names = (
        unpivot_by_role(deliveries, "match_id")
        .select("match_id", "player_id", col("player").alias("name"))
        .filter(col("player_id").isNotNull() & col("name").isNotNull())
        .distinct()
        .join(matches.select("match_id", "match_date"), "match_id")
        .groupBy("player_id", "name")
        .agg(
            *alias_columns(
                dict(
                    first_date=F.min("match_date"),
                    last_date=F.max("match_date"),
                    matches=count("*"),
                )
            )
        )
    )
    # A shared id can have any number of names, so use an aggregate instead of a window to avoid skew.
    latest_first = struct(-unix_date("last_date"), "name")
    current_names = names.groupBy("player_id").agg(
        min_by("name", latest_first).alias("name")
    )
    current_names = current_names.withColumn("is_current", lit(True))
    return names.join(current_names, ["player_id", "name"], "left").fillna(
        False, "is_current"
    )


def player_identity_groups(deliveries: DataFrame) -> DataFrame:
    """Group ids that may belong to the same player, using connected components over shared names.

    `group_id` is the smallest id in the group. Each id has an edge only to the smallest id for each of its names.
    """
    aliases = materialize(
        unpivot_by_role(deliveries)
        .select("player_id", "player")
        .dropna(subset="player_id")
        .distinct()
    )
    per_name = aliases.groupBy("player").agg(
        F.min("player_id").alias("parent"), count("*").alias("bearers")
    )
    shared_names = per_name.filter(col("bearers") > 1)
    edges = salted_join(
        aliases,
        shared_names,
        ["player"],
        find_hot_keys(aliases, "player"),
        spread_by=["player_id"],
    )
    edges = edges.select(col("player_id").alias("node"), "parent").filter(
        col("node") != col("parent")
    )

    components = connected_components(edges).toDF("player_id", "group_id")
    sizes = components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = (
        aliases.select("player_id").distinct().join(components, "player_id", "left")
    )
    members = members.withColumn("group_id", coalesce("group_id", "player_id"))
    with_sizes = salted_join(
        members,
        sizes,
        ["group_id"],
        find_hot_keys(components, "group_id"),
        ["player_id"],
        "left",
    )
    return with_sizes.select("player_id", "group_id", "group_size").fillna(
        1, "group_size"
    )


def estimate_distinct_players(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct batter, bowler and matchup counts per season, plus an overall row with a null season.

    HyperLogLog sketches are built once per season, then merged for the overall row.
    """

    def build_sketch(*id_columns: str) -> Column:
        has_ids = col(id_columns[0]).isNotNull() & col(id_columns[-1]).isNotNull()
        return hll_sketch_agg(when(has_ids, xxhash64(*id_columns)), SKETCH_SIZE_LOG2)

    sketches = dict(
        batters=build_sketch("batter_id"),
        bowlers=build_sketch("bowler_id"),
        matchups=build_sketch("batter_id", "bowler_id"),
    )
    per_season = (
        deliveries.groupBy("match_id", "batter_id", "bowler_id")
        .agg(count("*").alias("deliveries"))
        .join(matches.select("match_id", "season"), "match_id")
        .groupBy("season")
        .agg(*sum_columns(["deliveries"]), *alias_columns(sketches))
    )
    overall = per_season.agg(
        *sum_columns(["deliveries"]),
        *(hll_union_agg(name).alias(name) for name in sketches)
    )
    estimates = {name: hll_sketch_estimate(name) for name in sketches}
    return union_tables([per_season, overall.fillna(0)]).withColumns(estimates)


def find_hot_batter_ids(
    deliveries: DataFrame, min_share: float = HOT_BATTER_MIN_SHARE
) -> DataFrame:
    """Find batter ids with at least `min_share` of the deliveries that have an id, such as shared or placeholder ids.

    Counts are exact because partial aggregation before the shuffle costs no more than a sketch would.
    """
    counts = (
        deliveries.filter(col("batter_id").isNotNull())
        .groupBy("batter_id")
        .agg(count("*").alias("deliveries"))
    )
    counts = counts.withColumn(
        "all_deliveries", counts.agg(F.sum("deliveries")).scalar()
    )
    return counts.filter(col("deliveries") / col("all_deliveries") >= min_share)
