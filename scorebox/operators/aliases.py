"""Venue name normalization.

The alias table has one row per rename: `old_venue` (unique), `new_venue`, and `stale_text`, a substring of the old name
that should no longer appear anywhere. It is maintained manually and does not grow with the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    map_from_entries,
    struct,
    try_element_at,
)


def apply_aliases(df: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Replace each `venue` that exactly matches an old name. Aliases are not resolved transitively.

    The aliases are sent to the tasks as a single map, which avoids a potentially skewed shuffle by venue.
    """
    if aliases is None:
        return df
    alias_map = aliases.agg(
        map_from_entries(collect_set(struct("old_venue", "new_venue")))
    ).scalar()
    return df.withColumn(
        "venue", coalesce(try_element_at(alias_map, col("venue")), "venue")
    )


def normalize_venues(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each match's stored and normalized venue, and whether they differ."""
    normalized = apply_aliases(
        matches.select("match_id", col("venue").alias("stored_venue"), "venue"), aliases
    )
    return normalized.withColumn(
        "changed", ~col("venue").eqNullSafe(col("stored_venue"))
    )


def collect_alias_values(aliases: DataFrame, column: str) -> Column:
    """Return the distinct values of an alias table column as an array."""
    return aliases.agg(collect_set(column)).scalar()


def with_stale_texts(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `stale_texts`, the stale substrings found in the row's `venue`. Matching is literal, with no wildcards."""
    matching_texts = F.filter("stale_texts", lambda text: col("venue").contains(text))
    return df.withColumn(
        "stale_texts", collect_alias_values(aliases, "stale_text")
    ).withColumn("stale_texts", matching_texts)
