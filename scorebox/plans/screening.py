"""Validate the files in the landing folder without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scorebox.plans.reload import QUARANTINE
from scorebox.sources.documents import filter_rejected_documents, document_verdict
from scorebox.sources.landing import is_match_file, parse_files, ensure_min_partitions
from scorebox.sources.store import TableStore

FILE_VERDICTS = "file_verdicts"


def validate_arrivals(files: DataFrame, store: TableStore) -> DataFrame:
    """Publish and return a validation result for every incoming file, including overwritten ones.

    Non-match files are marked 'skipped'. Match files that a load would reject go to 'quarantine' with their raw text.
    """
    with store.change() as txn:
        parsed = parse_files(ensure_min_partitions(files.filter(is_match_file())))
        validated = txn.workspace.materialize(parsed.drop("season", "info", "innings"))
        skipped = files.filter(~is_match_file()).select(
            "file_id", "file_path", lit("skipped").alias("verdict")
        )
        verdicts = validated.select("file_id", "file_path", document_verdict()).union(
            skipped
        )
        txn.put(
            {FILE_VERDICTS: verdicts, QUARANTINE: filter_rejected_documents(validated)}
        )
    return txn.table(FILE_VERDICTS)
