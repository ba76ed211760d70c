"""T20 cricket playing and scoring rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    lit,
    map_contains_key,
    nullif,
    size,
    try_element_at,
    when,
    year,
)

BALLS_PER_OVER = 6
BALLS_PER_INNINGS = 120
WICKETS_PER_INNINGS = 10

# The two innings of regular play; higher numbers are tie-breaks.
REGULAR_INNINGS = (1, 2)

# Innings phases, and the zero-based overs at which the middle and death phases begin.
PHASES = ("powerplay", "middle", "death")
FIRST_MIDDLE_OVER = 6
FIRST_DEATH_OVER = 15

# Types of extras that make a delivery illegal.
WIDES = "wides"
NO_BALLS = "noballs"

# Dismissal types that are not credited to the bowler.
UNCREDITED_DISMISSALS = (
    "run out",
    "retired hurt",
    "retired out",
    "obstructing the field",
)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def derive_season(match_date: Column) -> Column:
    """Return the year of the match start date. Season labels such as '2007/08' are ambiguous and never used."""
    return year(match_date)


def derive_phase(over_no: Column) -> Column:
    """Map an over number to its innings phase."""
    powerplay, middle, death = PHASES
    return (
        when(over_no < FIRST_MIDDLE_OVER, powerplay)
        .when(over_no < FIRST_DEATH_OVER, middle)
        .otherwise(death)
    )


def is_registered(registry: Column, name: Column) -> Column:
    """Check whether the name is in the match registry. Returns false if the registry is null."""
    return holds(map_contains_key(registry, name))


def resolve_player_id(registry: Column, name: Column) -> Column:
    """Look up a player's registry id, falling back to the name for unregistered players."""
    return coalesce(
        try_element_at(registry, name), when(~is_registered(registry, name), name)
    )


def is_credited_to_bowler(dismissal_type: Column) -> Column:
    """Check whether a dismissal type is credited to the bowler. Unrecognized types are credited."""
    return ~dismissal_type.isin(*UNCREDITED_DISMISSALS)


def extras_flags(extras: Column) -> dict[str, Column]:
    """Return `is_wide`, `is_noball` and `is_legal` as 0/1 flags. A key in `extras` counts even with zero runs."""
    is_wide, is_no_ball = (
        holds(map_contains_key(extras, extra_type)) for extra_type in (WIDES, NO_BALLS)
    )
    return _to_int_flags(
        is_wide=is_wide, is_noball=is_no_ball, is_legal=~(is_wide | is_no_ball)
    )


def wicket_flags(dismissal_types: Column) -> dict[str, Column]:
    """Return `is_wicket` and `is_bowler_wicket` as 0/1 flags, so two dismissals on one delivery count once."""
    # `exists` is equivalent, but its lambda would break whole-stage code generation partway through flattening.
    credited = array_except(dismissal_types, lit(list(UNCREDITED_DISMISSALS)))
    return _to_int_flags(
        is_wicket=size(dismissal_types) > 0, is_bowler_wicket=size(credited) > 0
    )


def _to_int_flags(**conditions: Column) -> dict[str, Column]:
    return {
        name: holds(condition).cast("smallint")
        for name, condition in conditions.items()
    }


def is_legal_ball() -> Column:
    """Check whether a delivery counts towards its over."""
    return col("is_legal") == 1


def is_regular_innings() -> Column:
    """Check whether a row belongs to regular play rather than a tie-break."""
    return col("innings").isin(*REGULAR_INNINGS)


def is_decided() -> Column:
    """Check whether a match has a winner. Returns false for ties and no-results."""
    return col("winner").isNotNull()


def side_batting_first() -> Column:
    """Derive the team that batted first from the toss, defaulting to `team1` if the toss is unknown."""
    toss_winner = col("toss_winner")
    team1 = col("team1")
    toss_loser = when(toss_winner == team1, col("team2")).otherwise(team1)
    return when(col("toss_decision") == "bat", toss_winner).otherwise(toss_loser)
