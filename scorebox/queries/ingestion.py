"""Queries over the raw match files and archives, before they are loaded into tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators import aliases, downloads, flatten
from scorebox.plans.screening import validate_arrivals
from scorebox.queries.sql import (
    CURRENT_DOCUMENTS_CTE,
    VALIDATED_FILES_CTE,
    NON_BOWLER_DISMISSALS,
    resolve_venue_alias,
    total,
)
from scorebox.sources.dataset import Dataset
from scorebox.sources.landing import get_current_documents
from scorebox.sources.store import TableStore


def validate_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validation result for every file ever received in the landing folder. Quarantine invalid match files."""
    return validate_arrivals(
        Dataset(spark, folder).match_files, TableStore.temporary(spark)
    )


FILE_VERDICTS_SQL = f"""
WITH {VALIDATED_FILES_CTE}
SELECT file_id, file_path, coalesce(verdict, 'skipped') AS verdict
FROM match_files LEFT JOIN screened_files USING (file_id, file_path)
"""


def flatten_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the documents in the landing folder into match rows."""
    data = Dataset(spark, folder)
    return flatten.flatten_matches(
        get_current_documents(data.match_files), data.aliases
    )


FLAT_MATCHES_SQL = f"WITH {CURRENT_DOCUMENTS_CTE} SELECT * FROM new_matches"


def flatten_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the documents in the landing folder into delivery rows."""
    return flatten.flatten_deliveries(
        get_current_documents(Dataset(spark, folder).match_files)
    )


FLAT_DELIVERIES_SQL = f"WITH {CURRENT_DOCUMENTS_CTE} SELECT * FROM new_deliveries"


def unregistered_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return players whose name was used as a fallback ID, with an ID suggested by other documents."""
    return flatten.unregistered_players(
        get_current_documents(Dataset(spark, folder).match_files)
    )


UNREGISTERED_PLAYERS_SQL = f"""
WITH {CURRENT_DOCUMENTS_CTE}, registered AS (
    SELECT file_id, unnest(map_keys(people)) AS name, nullif(unnest(map_values(people)), '') AS id FROM documents
), on_field AS (
    SELECT file_id, unnest(json_extract_string(ball, ['$.batter', '$.bowler'])) AS name
    FROM file_balls SEMI JOIN documents USING (file_id)
), strangers AS (
    SELECT name, count(DISTINCT file_id) AS matches, count(*) AS appearances
    FROM on_field ANTI JOIN registered USING (file_id, name) WHERE name <> '' GROUP BY name
)
SELECT name, matches, appearances, count(DISTINCT id) AS known_ids, if(known_ids = 1, min(id), NULL) AS suggested_id
FROM strangers LEFT JOIN registered USING (name) GROUP BY name, matches, appearances
"""


def extras_and_dismissal_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Count extras and dismissals by season and kind, a breakdown that the stored flags do not preserve."""
    return flatten.count_extras_and_dismissal_kinds(
        get_current_documents(Dataset(spark, folder).match_files)
    )


EXTRAS_AND_DISMISSAL_KINDS_SQL = f"""
WITH {CURRENT_DOCUMENTS_CTE}, balls AS (
    SELECT year(match_date)::INT AS season, json_extract(ball, '$.extras')::MAP(VARCHAR, BIGINT) AS extras,
           json_extract_string(ball, '$.wickets[*].kind') AS kinds
    FROM file_balls JOIN documents USING (file_id)
)
SELECT season, 'extra' AS family, kind, count(*) AS entries, {total("given")} AS runs,
       kind IN ('wides', 'noballs') AS sets_flag
FROM (SELECT season, unnest(map_keys(extras)) AS kind, unnest(map_values(extras)) AS given FROM balls) GROUP BY ALL
UNION ALL
SELECT season, 'wicket', kind, count(*), NULL, NOT list_contains({NON_BOWLER_DISMISSALS}, kind)
FROM (SELECT season, unnest(kinds) AS kind FROM balls) GROUP BY season, kind
"""


def normalize_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Map former venue names in the stored matches to their current names using the alias table."""
    data = Dataset(spark, folder)
    return aliases.normalize_venues(data.matches, data.aliases)


NORMALIZED_VENUES_SQL = f"""
SELECT *, venue IS DISTINCT FROM stored_venue AS changed
FROM (SELECT match_id, m.venue AS stored_venue, {resolve_venue_alias("m.venue")} AS venue FROM raw_matches AS m)
"""


def read_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents in every downloaded zip archive, with size and checksum."""
    return downloads.list_members(Dataset(spark, folder).archives)


def validate_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validation result for every document in the downloaded zip archives."""
    return downloads.validate_members(Dataset(spark, folder).archives)


def archive_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents added, changed or removed in each weekly download."""
    return downloads.diff_snapshots(Dataset(spark, folder).archives)
