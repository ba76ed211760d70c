"""Season-based data retention for the stored tables."""

from pyspark.sql import DataFrame

from scorebox.operators.inventory import season_inventory
from scorebox.operators.lookup import null_safe_join
from scorebox.operators.seasons import filter_recent_seasons
from scorebox.schemas import DELIVERIES, MATCH_KEY, MATCHES, SHADOWED_MATCHES
from scorebox.sources.store import TableStore


def apply_season_retention(
    deliveries: DataFrame,
    matches: DataFrame,
    store: TableStore,
    seasons: int | None,
    shadowed: DataFrame | None = None,
) -> DataFrame:
    """Publish only the matches of the last `seasons` calendar years and their deliveries; None or 0 keeps every season.

    All columns are preserved. Per-competition tables keep that layout, and their `shadowed` matches are carried over.
    Returns the row counts per season before and after retention.
    """
    key_cols = [name for name in ("competition", *MATCH_KEY) if name in matches.columns]
    with store.change() as txn:
        txn.drop(SHADOWED_MATCHES)
        if shadowed is not None:
            txn.put({SHADOWED_MATCHES: shadowed})
        txn.put({MATCHES: filter_recent_seasons(matches, seasons)})
        txn.put(
            {
                DELIVERIES: null_safe_join(
                    deliveries,
                    txn.table(MATCHES).select(*key_cols),
                    key_cols,
                    "left_semi",
                )
            }
        )
    before = season_inventory(deliveries, matches, key_cols).drop("runs")
    after = season_inventory(txn.table(DELIVERIES), txn.table(MATCHES), key_cols).drop(
        "runs"
    )
    return before.join(
        after.toDF("season", "kept_matches", "kept_deliveries"), "season", "left"
    ).fillna(0)
