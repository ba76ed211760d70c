"""Validation and history of the weekly downloads. Each download is a full snapshot of one competition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from scorebox.functions.measures import alias_columns, sum_columns
from scorebox.operators.feeds import latest_per_key
from scorebox.operators.ordering import add_row_number, add_running_totals
from scorebox.sources.archives import hash_members, is_member, parse_members
from scorebox.sources.documents import OUT_OF_RANGE, VALID, document_verdict
from scorebox.sources.scratch import materialize

LOADED = "loaded"
DOWNLOAD_COLUMNS = ["archive_id", "competition", "fetched_at"]
FETCH_ORDER = ["fetched_at", "archive_id"]


def list_members(archives: DataFrame) -> DataFrame:
    """List the documents in each complete zip with their size and checksum, including invalid documents."""
    members = hash_members(archives).filter(is_member())
    return members.select(
        "archive_id",
        "member_no",
        "competition",
        "member_name",
        "match_id",
        "size_bytes",
        "sha256",
    )


def validate_members(archives: DataFrame) -> DataFrame:
    """Validate the documents in each complete zip to show which member caused a download to be rejected."""
    members = parse_members(archives).filter(is_member())
    return members.select(
        "archive_id", "member_no", "competition", "member_name", document_verdict()
    )


def validate_downloads(archives: DataFrame, parsed_members: DataFrame) -> DataFrame:
    """Build the download ledger: each download's `verdict` and its `matches` and `deliveries` counts.

    Any validation failure rejects the entire download.
    """
    counts = dict(
        matches=count_if(is_member()),
        invalid=count_if(~col("verdict").isin(VALID, OUT_OF_RANGE)),
        unstorable=count_if(col("verdict") == OUT_OF_RANGE),
        deliveries=F.sum("deliveries"),
    )
    archive_stats = (
        parsed_members.groupBy("archive_id", "match_id")
        .agg(*alias_columns(counts))
        .groupBy("archive_id")
        .agg(*sum_columns(counts), F.max("matches").alias("most_copies"))
    )
    verdict = (
        when(col("matches").isNull(), "unreadable")
        .when(col("matches") == 0, "no_documents")
        .when(col("invalid") > 0, "invalid_document")
        .when(col("most_copies") > 1, "duplicate_match")
        .when(col("unstorable") > 0, OUT_OF_RANGE)
        .otherwise(LOADED)
    )
    downloads = archives.select(*DOWNLOAD_COLUMNS).join(
        archive_stats, "archive_id", "left"
    )
    return downloads.select(
        *DOWNLOAD_COLUMNS, verdict.alias("verdict"), "matches", "deliveries"
    )


def get_latest_downloads(ledger: DataFrame) -> DataFrame:
    """Return the ledger row of the most recently fetched download for each competition."""
    return latest_per_key(ledger, ["competition"], struct(*FETCH_ORDER))


def get_served_downloads(ledger: DataFrame) -> DataFrame:
    """Return the ledger row of each competition's latest valid download, which is the one served to readers."""
    return get_latest_downloads(ledger.filter(col("verdict") == LOADED))


def shadowed_matches(served: DataFrame) -> DataFrame:
    """Return `competition` and `match_id` of served matches whose id is also in another competition's later download."""
    latest_competition = max_by("competition", struct(*FETCH_ORDER))
    per_match = served.groupBy("match_id").agg(
        latest_competition.alias("latest"), count("*").alias("copies")
    )
    duplicates = served.select("competition", "match_id").join(
        per_match.filter(col("copies") > 1), "match_id"
    )
    return duplicates.filter(col("competition") != col("latest")).select(
        "competition", "match_id"
    )


def build_serving_history(ledger: DataFrame) -> DataFrame:
    """Return the snapshot served for a competition after each of its downloads, applied in fetch order."""
    is_loaded = col("verdict") == LOADED
    downloads = add_running_totals(
        ledger, ["competition"], FETCH_ORDER, {"loads": is_loaded.cast("int")}
    )
    served_columns = {
        f"served_{name}": col(name) for name in ("archive_id", "matches", "deliveries")
    }
    loads = downloads.filter(is_loaded).select(
        "competition", "loads", *alias_columns(served_columns)
    )
    history = downloads.join(loads, ["competition", "loads"], "left").fillna(
        0, ["served_matches", "served_deliveries"]
    )
    return history.select("archive_id", "competition", "verdict", *served_columns)


def diff_snapshots(archives: DataFrame) -> DataFrame:
    """Return the documents added, changed or removed in each complete zip since its competition's previous one."""
    members = materialize(
        hash_members(archives).select(
            *DOWNLOAD_COLUMNS, "member_no", "member_name", "sha256"
        )
    )
    numbered = add_row_number(
        members.select(*DOWNLOAD_COLUMNS).distinct(), FETCH_ORDER, by=["competition"]
    )
    next_row_number = (col("place") + 1).alias("place")
    previous = numbered.select(
        "competition", next_row_number, col("archive_id").alias("previous_archive_id")
    )
    snapshot_pairs = materialize(
        numbered.join(previous, ["competition", "place"], "left")
    )

    diff_key = ["archive_id", "member_name", "competition", "previous_archive_id"]
    versions = members.filter(is_member()).select(
        "archive_id", "member_name", struct("member_no", "sha256")
    )
    after = snapshot_pairs.join(
        versions.toDF("archive_id", "member_name", "now"), "archive_id"
    )
    before = snapshot_pairs.join(
        versions.toDF("previous_archive_id", "member_name", "before"),
        "previous_archive_id",
    )
    # If an archive has duplicate member names, use the member with the highest `member_no`.
    checksums = {side: F.max(side)["sha256"] for side in ("now", "before")}
    compared = (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy(*diff_key)
        .agg(*alias_columns(checksums))
    )
    change = (
        when(col("before").isNull(), "added")
        .when(col("now").isNull(), "removed")
        .otherwise("changed")
    )
    return compared.filter(~col("now").eqNullSafe(col("before"))).select(
        *diff_key, change.alias("change")
    )
