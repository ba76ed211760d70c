"""Split the stored tables into clean tables and quarantine tables for matches that fail a quality check."""

from pyspark.sql import DataFrame

from scorebox.operators.audits import failed_checks
from scorebox.operators.quality import (
    LoadRefused,
    require_checks_passed,
    run_checks,
    build_standard_checks,
)
from scorebox.operators.totals import count_rows_by_table
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.sources.store import Snapshot, TableStore

QUARANTINE_TABLES = {
    MATCHES: "quarantined_matches",
    DELIVERIES: "quarantined_deliveries",
}
# The last two standard checks validate match counts, which quarantining matches cannot fix.
_ROW_LEVEL_CHECK_COUNT = 9


def quarantine_failed_matches(
    deliveries: DataFrame, matches: DataFrame, aliases: DataFrame, store: TableStore
) -> Snapshot:
    """Publish valid matches and their deliveries, and quarantine all other rows with their `failed_checks`.

    Rows are not modified. Commits only if the input and output row counts match and the clean tables pass the checks.
    """
    inputs = {MATCHES: matches, DELIVERIES: deliveries}
    with store.change() as txn:
        failed = txn.workspace.materialize(failed_checks(deliveries, matches, aliases))
        clean = {
            name: df.join(failed, "match_id", "left_anti")
            for name, df in inputs.items()
        }
        txn.put(
            {
                **clean,
                **{
                    QUARANTINE_TABLES[name]: df.join(failed, "match_id")
                    for name, df in inputs.items()
                },
            }
        )

        outputs = {
            name: txn.table(name)
            for name in [*QUARANTINE_TABLES, *QUARANTINE_TABLES.values()]
        }
        input_counts, output_counts = (
            dict(count_rows_by_table(tables, "name").collect())
            for tables in (inputs, outputs)
        )
        if input_counts != {
            name: output_counts[name] + output_counts[quarantine_name]
            for name, quarantine_name in QUARANTINE_TABLES.items()
        }:
            raise LoadRefused(
                f"the input has {input_counts} rows, but {output_counts} were written"
            )
        require_checks_passed(
            run_checks(
                outputs[DELIVERIES],
                outputs[MATCHES],
                aliases,
                build_standard_checks()[:_ROW_LEVEL_CHECK_COUNT],
            )
        )
    return store.snapshot(txn.version)
