"""Flatten valid match documents into rows without shuffling the documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    posexplode,
    size,
    transform,
    when,
)

from scorebox.functions import rules
from scorebox.functions.measures import build_struct
from scorebox.operators.aliases import apply_aliases
from scorebox.operators.totals import ROLES
from scorebox.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS
from scorebox.sources.documents import all_deliveries

_MATCH_STRING_COLUMNS = (
    "venue",
    "city",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
    "winner",
)
_DELIVERY_STRING_COLUMNS = (
    "batting_team",
    "batter_id",
    "batter",
    "bowler_id",
    "bowler",
)


def flatten_matches(
    documents: DataFrame,
    aliases: DataFrame | None = None,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Return one match table row per document, with the `passthrough` columns first."""
    matches = _nullify_empty_strings(
        documents.select(*passthrough, "match_id", "season", "info.*"),
        _MATCH_STRING_COLUMNS,
    )
    return apply_aliases(matches.select(*passthrough, *MATCH_COLUMNS), aliases)


def flatten_deliveries(
    documents: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Return one delivery table row per delivery, excluding super overs, with the `passthrough` columns first."""
    derived = {
        "phase": rules.derive_phase(col("over_no")),
        **{
            f"{role}_id": rules.resolve_player_id(col("people"), col(role))
            for role in ROLES
        },
        "runs_batter": col("runs.batter").cast("smallint"),
        "runs_total": col("runs.total").cast("smallint"),
        **rules.extras_flags(col("extras")),
        **rules.wicket_flags(col("wickets.kind")),
    }
    deliveries = _explode_deliveries(
        documents.select(*passthrough, "match_id", "info.people", "innings")
    ).withColumns(derived)
    return _nullify_empty_strings(deliveries, _DELIVERY_STRING_COLUMNS).select(
        *passthrough, *DELIVERY_COLUMNS
    )


def count_extras_and_dismissal_kinds(documents: DataFrame) -> DataFrame:
    """Count each kind of extra and dismissal per season, and report whether the stored flags record it."""

    def build_entry(family: str, kind: Column, runs: Column) -> Column:
        return build_struct(family=lit(family), kind=kind, runs=runs.try_cast("long"))

    extras = transform(
        map_entries("extras"),
        lambda extra: build_entry("extra", extra["key"], extra["value"]),
    )
    wickets = transform(
        "wickets.kind", lambda kind: build_entry("wicket", kind, lit(None))
    )
    kind = col("kind")
    is_illegal = kind.isin(rules.WIDES, rules.NO_BALLS)
    sets_flag = when(col("family") == "extra", is_illegal).otherwise(
        rules.is_credited_to_bowler(kind)
    )
    return (
        _explode_deliveries(documents.select("season", "innings"))
        .select("season", inline(_concat_non_null(extras, wickets)))
        .groupBy("season", "family", "kind")
        .agg(count("*").alias("entries"), F.sum("runs").alias("runs"))
        .withColumn("sets_flag", sets_flag)
    )


def unregistered_players(documents: DataFrame) -> DataFrame:
    """Find names used as fallback player ids, and suggest an id where other registries agree on one.

    Each document is reduced to one entry per name before the shuffle.
    """

    def build_entry(name: Column, player_id: Column, appearances: Column) -> Column:
        return build_struct(
            name=name, player_id=player_id.cast("string"), appearances=appearances
        )

    def build_unregistered_entry(name: Column) -> Column:
        return build_entry(
            name, lit(None), size(F.filter("on_field", lambda other: other == name))
        )

    registry = col("people")
    deliveries = all_deliveries(col("innings"))
    names = array_remove(array_distinct("on_field"), "")
    unregistered = F.filter(names, lambda name: ~rules.is_registered(registry, name))
    entries = _concat_non_null(
        transform(unregistered, build_unregistered_entry),
        transform(
            map_entries(registry),
            lambda entry: build_entry(entry["key"], entry["value"], lit(0)),
        ),
    )
    return (
        documents.select(
            "info.people",
            concat(*(deliveries[role] for role in ROLES)).alias("on_field"),
        )
        .select(inline(entries))
        .groupBy("name", rules.empty_to_null(col("player_id")).alias("player_id"))
        .agg(
            count_if(col("appearances") > 0).alias("matches"),
            F.sum("appearances").alias("appearances"),
        )
        .groupBy("name")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("appearances").alias("appearances"),
            count("player_id").alias("known_ids"),
            when(count("player_id") == 1, F.min("player_id")).alias("suggested_id"),
        )
        .filter(col("matches") > 0)
    )


def _explode_deliveries(documents: DataFrame) -> DataFrame:
    """Explode to one row per delivery with its position, its raw fields and the document's other columns."""
    passthrough = [name for name in documents.columns if name != "innings"]
    innings = documents.select(
        *passthrough, inline("innings").alias("innings", "batting_team", "overs")
    )
    overs = innings.select("*", inline("overs").alias("over_no", "deliveries")).drop(
        "overs"
    )
    balls = overs.select("*", posexplode("deliveries").alias("index", "delivery"))
    position = {
        "innings": col("innings"),
        "over_no": col("over_no"),
        "ball_in_over": col("index") + 1,
    }
    position_columns = (
        column.cast("smallint").alias(name) for name, column in position.items()
    )
    return balls.select(*passthrough, "batting_team", *position_columns, "delivery.*")


def _nullify_empty_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: rules.empty_to_null(col(name)) for name in columns})


def _concat_non_null(*arrays: Column) -> Column:
    return concat(*(coalesce(array, F.array()) for array in arrays))
