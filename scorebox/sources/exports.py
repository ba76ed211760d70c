"""CSV exports for end users and spreadsheet tools."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from scorebox.sources.filesystem import FileSystem

# RFC 4180: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the export at `<folder>/<name>`. Sort order is preserved across part files in filename order.

    The export is fully written to a staging path before it is renamed. The previous one moves to `<folder>/_replaced`.
    """
    fs = FileSystem(df.sparkSession, folder)
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    staging_path = f"{folder}/_draft-{name}-{timestamp}"
    target_path = f"{folder}/{name}"
    df.write.csv(staging_path, **_CSV_OPTIONS)
    if fs.exists(target_path):
        fs.rename(target_path, f"{folder}/_replaced/{name}-{timestamp}")
    fs.rename(staging_path, target_path)
