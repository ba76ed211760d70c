"""End-to-end scheduled refresh: load the data, publish the marts, and validate the written tables.

The report is returned and also stored in the 'check_report' table. If a check fails, the load is not rolled back, and
`ChecksFailed` is raised unless `strict` is False. Reruns are always safe; a rerun with the same `run_id`, such as the
scheduler's run date, also skips completed stages.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from scorebox.operators.quality import require_checks_passed
from scorebox.plans.catalog import publish_marts
from scorebox.plans.reload import reload_files, reload_pooled_archives
from scorebox.plans.sql_checks import SqlCheck, run_all_checks
from scorebox.schemas import DELIVERIES, MATCHES
from scorebox.sources.store import Snapshot, TableStore

CHECK_REPORT = "check_report"


def weekly_refresh(
    files: DataFrame,
    store: TableStore,
    aliases: DataFrame,
    run_id: str | None = None,
    strict: bool = True,
    seasons: int | None = None,
    own_checks: Sequence[SqlCheck] = (),
) -> DataFrame:
    """Refresh from match files. See `reload.reload_files` for the load step."""
    load = partial(reload_files, files, store, aliases, seasons, run_id)
    return _refresh(load, store, aliases, run_id, strict, own_checks)


def refresh_from_archives(
    archives: DataFrame,
    store: TableStore,
    aliases: DataFrame,
    run_id: str | None = None,
    strict: bool = True,
    seasons: int | None = None,
    own_checks: Sequence[SqlCheck] = (),
) -> DataFrame:
    """Refresh from downloaded zip archives. See `reload.reload_pooled_archives` for the load step."""
    load = partial(reload_pooled_archives, archives, store, aliases, seasons, run_id)
    return _refresh(load, store, aliases, run_id, strict, own_checks)


def _refresh(
    load: Callable[[], Snapshot],
    store: TableStore,
    aliases: DataFrame,
    run_id: str | None,
    strict: bool,
    own_checks: Sequence[SqlCheck],
) -> DataFrame:
    snapshot = store.snapshot()
    if run_id is not None and snapshot.notes.get("run_id") == run_id:
        publish_marts(snapshot.table(DELIVERIES), snapshot.table(MATCHES))
    else:
        snapshot = load()

    if CHECK_REPORT not in snapshot:
        with store.change() as txn:
            report = run_all_checks(
                txn.table(DELIVERIES), txn.table(MATCHES), aliases, own_checks
            )
            txn.put({CHECK_REPORT: report})

    report = store.table(CHECK_REPORT)
    if strict:
        require_checks_passed(report)
    return report
