"""Batter and bowler ratings adjusted for opponent quality.

A ridge regression models each ball's runs, minus the phase mean, as a batter effect plus a bowler effect. There is one
coefficient per player, so the coefficients stay in DataFrames like the rest of the data.

Given the bowler effects, each batter effect is a shrunk mean. Substituting it gives a symmetric system in the bowler
effects alone, which the conjugate gradient method solves in about a dozen iterations over the matchups.
"""

from contextlib import ExitStack
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, count, lit

from scorebox.functions.measures import sum_columns
from scorebox.functions.rules import is_legal_ball
from scorebox.models.baselines import mean_runs
from scorebox.operators.matchups import PAIR_KEY
from scorebox.operators.skew import (
    SALT_COLUMN,
    replicate_for_salts,
    add_salt,
    find_hot_keys,
)
from scorebox.operators.totals import merge_partial_totals
from scorebox.sources.scratch import Workspace, materialize

# Ridge penalty, equivalent to giving every player this many extra balls of exactly average play.
PRIOR_BALLS = 200
MAX_PASSES = 1000

# Broadcasts go through the driver on every iteration. Above this many players, use a shuffle join instead.
MAX_BROADCAST_PLAYERS = 10_000
PAIRS_PER_TASK = 4_000_000


def opponent_adjusted_ratings(
    deliveries: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Fit each player's `rating` in runs per 100 balls, within `tolerance` of the optimum. Lower is better for bowlers."""
    balls = deliveries.filter(
        is_legal_ball() & col("batter_id").isNotNull() & col("bowler_id").isNotNull()
    )
    with Workspace(deliveries.sparkSession) as workspace, ExitStack() as exit_stack:
        aggregations = [count("*").alias("balls"), F.sum("runs_batter").alias("runs")]
        phase_totals = workspace.materialize(balls.groupBy("phase").agg(*aggregations))
        residual = col("runs_batter") - col("runs") / col("balls")
        pairs = balls.join(broadcast(phase_totals), "phase").groupBy(*PAIR_KEY)
        pairs = pairs.agg(count("*").alias("balls"), F.sum(residual).alias("residual"))
        matchups = _MatchupPairs(pairs, workspace, exit_stack)

        bowlers = _solve_bowler_effects(matchups, tolerance / 100, workspace)
        adjusted_residual = col("residual") - col("balls") * col("effect")
        batters = _compute_batter_effects(
            matchups.with_effects(bowlers, "bowler_id"), adjusted_residual
        )

        def to_ratings(players: DataFrame, role: str) -> DataFrame:
            rating = 100 * (phase_totals.agg(mean_runs()).scalar() + col("effect"))
            ratings = players.select(lit(role), f"{role}_id", "balls", rating)
            return ratings.toDF("role", "player_id", "balls", "rating")

        return materialize(
            to_ratings(batters, "batter").union(to_ratings(bowlers, "bowler"))
        )


class _MatchupPairs:
    """The `balls` and summed `residual` of each batter-bowler pair, prepared for repeated joins.

    When there are too many players to broadcast, the pairs are partitioned by player once and cached until `exit_stack`
    closes, so each iteration shuffles only the effects. Hot keys are salted to spread their pairs across tasks.
    """

    def __init__(self, pairs: DataFrame, workspace: Workspace, exit_stack: ExitStack):
        self.pairs = workspace.materialize(pairs)
        player_counts = self.pairs.agg(
            *(approx_count_distinct(key).alias(key) for key in PAIR_KEY)
        ).first()
        shuffle_keys = [
            key for key in PAIR_KEY if player_counts[key] > MAX_BROADCAST_PLAYERS
        ]
        self._hot = {
            key: workspace.materialize(find_hot_keys(self.pairs, key))
            for key in shuffle_keys
        }
        self._dealt = {
            key: self._partitioned_by(key, exit_stack) for key in shuffle_keys
        }

    def _partitioned_by(self, key: str, exit_stack: ExitStack) -> DataFrame:
        parallelism = self.pairs.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, ceil(self.pairs.count() / PAIRS_PER_TASK))
        salted = (
            add_salt(self.pairs, self._hot[key], PAIR_KEY)
            .repartition(num_partitions, key, SALT_COLUMN)
            .persist()
        )
        exit_stack.callback(salted.unpersist)
        # Populate the cache now, as the planner only knows its partitioning once it is materialized.
        salted.count()
        return salted

    def with_effects(self, players: DataFrame, key: str) -> DataFrame:
        """Join each player's `effect` to the pairs on `key`."""
        effects = players.select(key, "effect")
        if key in self._hot:
            replicated = replicate_for_salts(effects, self._hot[key]).hint(
                "shuffle_hash"
            )
            return (
                self._dealt[key].join(replicated, [key, SALT_COLUMN]).drop(SALT_COLUMN)
            )
        return self.pairs.join(broadcast(effects), key)

    def absorbed(self, pairs: DataFrame, runs: Column) -> DataFrame:
        """Return the part of `runs` explained by batter effects, per bowler. A join hint prevents broadcasting it."""
        per_bowler = self.with_effects(
            _compute_batter_effects(pairs, runs), "batter_id"
        ).groupBy("bowler_id")
        return per_bowler.agg(
            F.sum(col("balls") * col("effect")).alias("absorbed")
        ).hint("shuffle_hash")


def _compute_batter_effects(pairs: DataFrame, runs: Column) -> DataFrame:
    shrunk_mean = F.sum(runs) / (F.sum("balls") + PRIOR_BALLS)
    return pairs.groupBy("batter_id").agg(
        *sum_columns(["balls"]), shrunk_mean.alias("effect")
    )


def _solve_bowler_effects(
    matchups: _MatchupPairs, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Solve for the bowler effects with the Chronopoulos-Gear variant of preconditioned conjugate gradients.

    This variant writes one table per iteration. The `gap` column is the residual of each bowler's equation, in runs.
    `preconditioned` is the change in effect that would zero that residual with the batter effects held fixed. `matvec`
    is the system matrix applied to that change, i.e. the actual reduction in the residual.
    """
    solver_residual = col("gap")
    preconditioned = solver_residual / (col("balls") + PRIOR_BALLS)
    matvec = solver_residual - col("absorbed")
    bowlers = workspace.materialize(
        merge_partial_totals(matchups.pairs, ["bowler_id"], ["balls", "residual"])
        .join(matchups.absorbed(matchups.pairs, col("residual")), "bowler_id")
        .select("bowler_id", "balls", (col("residual") - col("absorbed")).alias("gap"))
        .withColumns(
            {name: lit(0.0) for name in ("effect", "direction", "direction_response")}
        )
    )
    prev_norm_sq, step_size = float("inf"), 1.0
    for _ in range(MAX_PASSES):
        trial_pairs = matchups.with_effects(
            bowlers.withColumn("effect", preconditioned), "bowler_id"
        )
        explained_runs = matchups.absorbed(trial_pairs, col("balls") * col("effect"))
        bowlers = workspace.materialize(bowlers.join(explained_runs, "bowler_id"))
        max_residual, norm_sq, curvature = bowlers.agg(
            F.max(F.abs(solver_residual)),
            F.sum(solver_residual * preconditioned),
            F.sum(matvec * preconditioned),
        ).first()
        # The system is diagonally dominant by the penalty, so max_residual / PRIOR_BALLS bounds each effect's error.
        if (max_residual or 0) / PRIOR_BALLS <= tolerance:
            return bowlers

        momentum = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        step_size = norm_sq / (curvature - momentum * norm_sq / step_size)
        direction = preconditioned + momentum * col("direction")
        direction_matvec = matvec + momentum * col("direction_response")
        updates = dict(
            direction=direction,
            direction_response=direction_matvec,
            effect=col("effect") + step_size * direction,
            gap=solver_residual - step_size * direction_matvec,
        )
        bowlers = bowlers.withColumns(updates).drop("absorbed")
    raise RuntimeError(f"the ratings did not settle within {MAX_PASSES} passes")
