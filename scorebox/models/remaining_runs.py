"""Expected remaining runs in a first innings, for each state of balls bowled and wickets down.

An innings is modelled as a Markov chain over those states. The transition table is self-joined so that each iteration
doubles the number of balls a transition spans: seven iterations cover an innings, compared with 120 ball by ball.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, last, lit, struct, when

from scorebox.functions.measures import alias_columns, build_struct, sum_columns
from scorebox.functions.rules import is_legal_ball
from scorebox.operators.innings import (
    PLAYING_ORDER,
    transform_by_innings_length,
    with_preceding_sums,
)
from scorebox.operators.tasks import repartition_by_row_count
from scorebox.operators.totals import merge_partial_totals
from scorebox.schemas import INNINGS_KEY
from scorebox.sources.scratch import Workspace, materialize


def count_state_transitions(deliveries: DataFrame) -> DataFrame:
    """Sum `balls` and `runs` per transition from `state` to `next_state`, which is null at the end of an innings.

    Runs off illegal deliveries are attributed to the preceding legal ball.
    """
    next_state = build_struct(
        balls_before=col("balls_before") + 1, wickets_down=col("next_wickets")
    )
    return (
        transform_by_innings_length(
            deliveries, _transitions_in_playing_order, _transitions_by_ball
        )
        .filter(col("balls_before") >= 0)
        .groupBy("balls_before", "wickets_down", "next_wickets")
        .agg(*sum_columns(["balls", "runs"]))
        .select(
            struct("balls_before", "wickets_down").alias("state"),
            when(col("next_wickets").isNotNull(), next_state).alias("next_state"),
            "balls",
            "runs",
        )
    )


def _last_legal_ball_index() -> Column:
    """Return `balls_before` of the last legal ball at or before a delivery, or -1 if there is none."""
    return col("balls_before") + col("is_legal") - 1


def _transitions_in_playing_order(deliveries: DataFrame) -> DataFrame:
    """Map each delivery to its transition with windows over the sorted innings, avoiding a per-ball aggregation."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy(*PLAYING_ORDER)
    cumulative_window = innings_window.rowsBetween(Window.unboundedPreceding, 0)
    transition_columns = dict(
        balls_before=_last_legal_ball_index(),
        wickets_down=last("if_legal", ignorenulls=True).over(cumulative_window)[
            "wickets_down"
        ],
        next_wickets=expr("lead(if_legal) IGNORE NULLS").over(innings_window)[
            "wickets_down"
        ],
        balls=col("is_legal"),
        runs=col("runs_total"),
    )
    return (
        with_preceding_sums(
            repartition_by_row_count(deliveries, *INNINGS_KEY),
            balls_before="is_legal",
            wickets_down="is_wicket",
        )
        .withColumn("if_legal", when(is_legal_ball(), struct("wickets_down")))
        .select(*alias_columns(transition_columns))
    )


def _transitions_by_ball(deliveries: DataFrame) -> DataFrame:
    """Compute each ball's transition by aggregation, for innings too long for a single task."""
    # Each delivery contributes its runs to the last legal ball. A legal ball also sets the previous one's next_wickets.
    wickets = when(is_legal_ball(), col("wickets_down"))
    ball_index = _last_legal_ball_index()
    null = lit(None)
    contributions = array(
        build_struct(
            balls_before=ball_index,
            wickets_down=wickets,
            next_wickets=null,
            runs=col("runs_total"),
        ),
        build_struct(
            balls_before=ball_index - 1,
            wickets_down=null,
            next_wickets=wickets,
            runs=null,
        ),
    )
    return (
        with_preceding_sums(
            deliveries, balls_before="is_legal", wickets_down="is_wicket"
        )
        .select(*INNINGS_KEY, inline(contributions))
        .groupBy(*INNINGS_KEY, "balls_before")
        .agg(
            *(F.max(name).alias(name) for name in ("wickets_down", "next_wickets")),
            *sum_columns(["runs"])
        )
        .select(
            "balls_before",
            "wickets_down",
            "next_wickets",
            lit(1).alias("balls"),
            "runs",
        )
    )


def expected_remaining_runs(deliveries: DataFrame) -> DataFrame:
    """Return the `balls` bowled in each observed first-innings state and the expected `remaining_runs` from it."""
    state_window = Window.partitionBy("state")
    balls = F.sum("balls").over(state_window)
    with Workspace(deliveries.sparkSession) as workspace:
        # Weight `runs` by the transition probability (`chance`), so a state's expectation is a sum over its transitions.
        transitions = count_state_transitions(deliveries.filter(col("innings") == 1))
        transitions = transitions.withColumns(
            {
                "chance": col("balls") / balls,
                "runs": col("runs") / balls,
                "balls": balls,
            }
        )
        transitions = workspace.materialize(transitions)
        max_ball_index = transitions.agg(F.max("state.balls_before")).first()[0] or 0
        for _ in range(max_ball_index.bit_length()):
            transitions = workspace.materialize(_compose_transitions(transitions))
        return materialize(
            transitions.select("state.*", "balls", col("runs").alias("remaining_runs"))
        )


def _compose_transitions(transitions: DataFrame) -> DataFrame:
    """Compose each transition with its successors, passing through those that end the innings."""
    successors = transitions.select(
        col("state").alias("next_state"),
        struct("next_state", "chance", "runs").alias("onward"),
    )
    probability = col("chance")
    next_probability = col("onward.chance")
    composed_columns = dict(
        next_state=col("onward.next_state"),
        chance=probability * next_probability,
        runs=col("runs") * next_probability + probability * col("onward.runs"),
    )
    composed = transitions.join(successors, "next_state").select(
        "state", "balls", *alias_columns(composed_columns)
    )
    terminal = transitions.filter(col("next_state").isNull())
    return merge_partial_totals(
        composed.unionByName(terminal),
        ["state", "balls", "next_state"],
        ["chance", "runs"],
    )
