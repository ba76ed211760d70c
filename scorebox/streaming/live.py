"""Live per-match metrics. Each micro-batch recomputes the affected matches from their current deliveries."""

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros, window

from scorebox.functions.measures import (
    alias_columns,
    runs_per_over,
    sum_columns,
    team_totals,
)
from scorebox.models.expected_runs import fit_expected_runs
from scorebox.models.features import PROGRESS_COLUMNS, legal_balls
from scorebox.models.fitted import Predictor
from scorebox.operators.feeds import in_force
from scorebox.plans.incremental import upsert_delivery_messages
from scorebox.schemas import DELIVERY_KEY, INNINGS_KEY
from scorebox.sources.store import Transaction, TableStore
from scorebox.streaming.runner import StreamJob

SESSION_GAP_SECONDS = 600


def live_scoreboard(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains the score of every innings."""
    return _build_per_match_job(feed, store, "scoreboard", scoreboard)


def live_play_sessions(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that sessionizes each match. A late delivery can merge two sessions, and a retraction can split one."""
    return _build_per_match_job(feed, store, "play_sessions", play_sessions)


def live_expected_runs(
    feed: DataFrame, deliveries: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that predicts `exp_total` per legal ball, rescoring when a late message changes the preceding state.

    The model is fitted to the stored `deliveries` on the first start, saved in the store and reused on restart.
    """
    model = _load_or_fit_model(store, deliveries)

    def score_balls(current_df: DataFrame) -> DataFrame:
        return model.predict(
            legal_balls(current_df).select(
                *DELIVERY_KEY, *PROGRESS_COLUMNS, "runs_total"
            ),
            "exp_total",
        )

    return _build_per_match_job(feed, store, "scored_balls", score_balls)


def scoreboard(deliveries: DataFrame) -> DataFrame:
    """Return the score, the last over started and the run rate of every innings."""
    aggs = {"deliveries": count("*"), **team_totals(), "last_over": F.max("over_no")}
    run_rate = runs_per_over("runs", "legal_balls").alias("run_rate")
    scores_df = deliveries.groupBy(*INNINGS_KEY).agg(*alias_columns(aggs))
    return scores_df.select(
        *INNINGS_KEY,
        "deliveries",
        "runs",
        "wickets",
        "legal_balls",
        "last_over",
        run_rate,
    )


def play_sessions(
    deliveries: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each match's timestamped deliveries, starting a new session after a gap over `max_gap_seconds`.

    Such a gap cannot occur within a tumbling window of that length, so deliveries are pre-aggregated per window first.
    """
    aggs = {
        "deliveries": count("*"),
        "runs": F.sum("runs_total"),
        "wickets": F.sum("is_wicket"),
    }
    match_window = Window.partitionBy("match_id").orderBy("first_ball_at")
    gap_micros = unix_micros("first_ball_at") - unix_micros(
        lag("last_ball_at").over(match_window)
    )
    return (
        deliveries.filter(col("bowled_at").isNotNull())
        .groupBy("match_id", window("bowled_at", f"{max_gap_seconds} seconds"))
        .agg(
            F.min("bowled_at").alias("first_ball_at"),
            F.max("bowled_at").alias("last_ball_at"),
            *alias_columns(aggs),
        )
        .withColumn("resumes", gap_micros > max_gap_seconds * 1_000_000)
        .withColumn("session", count_if("resumes").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_ball_at").alias("first_ball_at"),
            F.max("last_ball_at").alias("last_ball_at"),
            *sum_columns(aggs),
        )
        .drop("session")
    )


def _build_per_match_job(
    feed: DataFrame,
    store: TableStore,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    def apply_batch(txn: Transaction, messages: DataFrame) -> None:
        latest_messages = upsert_delivery_messages(txn, messages).after
        txn.replace(
            table,
            latest_messages.select("match_id"),
            transform(in_force(latest_messages)),
        )

    return StreamJob(feed, store, apply_batch, table)


def _load_or_fit_model(store: TableStore, deliveries: DataFrame) -> Predictor:
    if "model" not in store.snapshot().notes:
        model = fit_expected_runs(legal_balls(deliveries)).model
        with store.change() as txn:
            txn.notes["model"] = f"_models/{uuid.uuid4().hex}" if model else None
            if model:
                model.save(f"{store.root}/{txn.notes['model']}")
    model_dir = store.snapshot().notes["model"]
    return Predictor(
        PipelineModel.load(f"{store.root}/{model_dir}") if model_dir else None
    )
