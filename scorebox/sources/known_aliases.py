"""Default venue aliases, used when no alias table is provided."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.schemas import SCHEMAS, VENUE_ALIASES

# Known venue renames as (old_venue, new_venue, stale_text).
BUILT_IN_ALIASES = [
    (
        "Maharaja Yadavindra Singh International Cricket Stadium, New Chandigarh",
        "Maharaja Yadavindra Singh International Cricket Stadium, Mullanpur",
        "New Chandigarh",
    )
]


def built_in_aliases(spark: SparkSession) -> DataFrame:
    """Return the default venue aliases as a DataFrame."""
    return spark.createDataFrame(BUILT_IN_ALIASES, SCHEMAS[VENUE_ALIASES])
