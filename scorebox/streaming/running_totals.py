"""Live aggregates across matches. Each micro-batch applies the delta for the matches it affects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebox.functions.measures import (
    bowling_totals,
    matchup_totals,
    runs_per_over,
    strike_rate,
    team_totals,
)
from scorebox.functions.rounding import round_half_up
from scorebox.operators.aliases import apply_aliases
from scorebox.operators.bowling import with_league_par, league_totals
from scorebox.operators.feeds import in_force
from scorebox.operators.matchups import PAIR_KEY
from scorebox.operators.totals import merge_partial_totals
from scorebox.plans.incremental import (
    update_totals_incrementally,
    map_revisions,
    upsert_both_feeds,
    upsert_delivery_messages,
)
from scorebox.sources.store import Transaction, TableStore
from scorebox.streaming.runner import StreamJob, multiplex_streams, demultiplex_batch

MATCHUPS = "matchups"
VENUE_PHASE_RATES = "venue_phase_rates"
RUNS_SAVED = "runs_saved"
_LEAGUE_TOTALS = "league_totals"
_BOWLER_WORKLOADS = "bowler_workloads"


def live_matchups(feed: DataFrame, store: TableStore) -> StreamJob:
    """Build a job that maintains batter-bowler totals. Correcting a player reassigns the delivery to the new pair."""

    def apply_batch(txn: Transaction, messages: DataFrame) -> None:
        delivery_revision = map_revisions(
            in_force, upsert_delivery_messages(txn, messages)
        )
        rates = {"strike_rate": strike_rate("runs", "balls", 1)}
        update_totals_incrementally(
            txn, MATCHUPS, delivery_revision, PAIR_KEY, matchup_totals(), rates
        )

    return StreamJob(feed, store, apply_batch, MATCHUPS)


def live_venue_phase_rates(
    delivery_feed: DataFrame,
    match_feed: DataFrame,
    aliases: DataFrame | None,
    store: TableStore,
) -> StreamJob:
    """Build a job that maintains run rates by venue and phase.

    Deliveries are counted once their match appears in the match feed, and are reassigned if its venue changes.
    """

    def join_venues(
        delivery_messages: DataFrame, match_messages: DataFrame
    ) -> DataFrame:
        return in_force(delivery_messages).join(
            in_force(match_messages).select("match_id", "venue"), "match_id"
        )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Apply aliases before storing messages, so that later alias changes cannot make the totals inconsistent.
        revisions = upsert_both_feeds(
            txn,
            demultiplex_batch(batch_df, "delivery"),
            apply_aliases(demultiplex_batch(batch_df, "match"), aliases),
        )
        delivery_revision = map_revisions(
            join_venues, revisions.deliveries, revisions.matches
        )
        rates = {"run_rate": runs_per_over("runs", "legal_balls")}
        update_totals_incrementally(
            txn,
            VENUE_PHASE_RATES,
            delivery_revision,
            ["venue", "phase"],
            team_totals(),
            rates,
        )

    return StreamJob(
        multiplex_streams(delivery=delivery_feed, match=match_feed),
        store,
        apply_batch,
        VENUE_PHASE_RATES,
    )


def live_runs_saved(
    feed: DataFrame, deliveries: DataFrame, store: TableStore
) -> StreamJob:
    """Build a job that compares each bowler's runs conceded with the league rate for the phases they bowled in.

    League rates are computed once from the stored `deliveries`, in the first batch. Phases without a rate are excluded.
    """

    def apply_batch(txn: Transaction, messages: DataFrame) -> None:
        if _LEAGUE_TOTALS not in txn:
            txn.put(
                {_LEAGUE_TOTALS: league_totals(deliveries).filter(col("balls") > 0)}
            )
        delivery_revision = map_revisions(
            in_force, upsert_delivery_messages(txn, messages)
        )
        before_df, after_df = update_totals_incrementally(
            txn,
            _BOWLER_WORKLOADS,
            delivery_revision,
            ["bowler_id", "phase"],
            bowling_totals(),
            rates={},
            scope=["bowler_id"],
        )
        totals_df = merge_partial_totals(
            with_league_par(after_df, txn.table(_LEAGUE_TOTALS)),
            ["bowler_id"],
            ["balls", "runs", "par_runs"],
        )
        par_runs = col("par_runs")
        runs_saved = round_half_up(par_runs - col("runs"), 1)
        metrics_df = totals_df.withColumns(
            {"expected": par_runs.cast("double"), "runs_saved": runs_saved}
        )
        txn.replace(
            RUNS_SAVED,
            before_df.select("bowler_id").union(after_df.select("bowler_id")),
            metrics_df.drop(par_runs),
        )

    return StreamJob(feed, store, apply_batch, RUNS_SAVED)
