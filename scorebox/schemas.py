"""Names, keys and schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
SMALLINT = ShortType()

MATCHES = "raw_matches"
DELIVERIES = "raw_deliveries"
MATCH_FILES = "match_files"
MATCH_ARCHIVES = "match_archives"
MATCH_FEED = "match_feed"
DELIVERY_FEED = "delivery_feed"
VENUE_ALIASES = "venue_aliases"
SHADOWED_MATCHES = "shadowed_matches"

MATCH_KEY = ["match_id"]
INNINGS_KEY = ["match_id", "innings"]
DELIVERY_KEY = ["match_id", "innings", "over_no", "ball_in_over"]


def struct(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_MATCH_FIELDS = dict(
    match_id=TEXT,
    season=IntegerType(),
    match_date=DateType(),
    venue=TEXT,
    city=TEXT,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    winner=TEXT,
)
_DELIVERY_FIELDS = dict(
    match_id=TEXT,
    innings=SMALLINT,
    batting_team=TEXT,
    over_no=SMALLINT,
    ball_in_over=SMALLINT,
    phase=TEXT,
    batter_id=TEXT,
    batter=TEXT,
    bowler_id=TEXT,
    bowler=TEXT,
    runs_batter=SMALLINT,
    runs_total=SMALLINT,
    is_wide=SMALLINT,
    is_noball=SMALLINT,
    is_legal=SMALLINT,
    is_wicket=SMALLINT,
    is_bowler_wicket=SMALLINT,
)
_MESSAGE_FIELDS = dict(
    message_id=LongType(), received_at=TimestampType(), is_retracted=BooleanType()
)

MATCH_COLUMNS = list(_MATCH_FIELDS)
DELIVERY_COLUMNS = list(_DELIVERY_FIELDS)

SCHEMAS = {
    MATCHES: struct(**_MATCH_FIELDS),
    DELIVERIES: struct(**_DELIVERY_FIELDS),
    MATCH_FILES: struct(
        file_id=LongType(), file_path=TEXT, arrived_at=TimestampType(), file_text=TEXT
    ),
    MATCH_ARCHIVES: struct(
        archive_id=LongType(),
        competition=TEXT,
        fetched_at=TimestampType(),
        zip_bytes=BinaryType(),
    ),
    MATCH_FEED: struct(**_MESSAGE_FIELDS, **_MATCH_FIELDS),
    DELIVERY_FEED: struct(
        **_MESSAGE_FIELDS, bowled_at=TimestampType(), **_DELIVERY_FIELDS
    ),
    VENUE_ALIASES: struct(old_venue=TEXT, new_venue=TEXT, stale_text=TEXT),
}
