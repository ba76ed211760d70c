"""The command line: one command per job. The exit status is 1 if a check fails or a load is refused."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from scorebox import schemas
from scorebox.models import expected_runs
from scorebox.models.features import Holdout
from scorebox.operators import quality
from scorebox.operators.downloads import LOADED, get_latest_downloads
from scorebox.operators.inventory import load_summary
from scorebox.operators.seasons import SeasonRange
from scorebox.plans import catalog, export, feed_merge, merge, reload, retention, upkeep
from scorebox.plans.dashboard import Selection, extract_dashboard
from scorebox.plans.quarantine import QUARANTINE_TABLES, quarantine_failed_matches
from scorebox.plans.refresh import refresh_from_archives, weekly_refresh
from scorebox.plans.sql_checks import SqlCheck, read_sql_checks, run_all_checks
from scorebox.schemas import DELIVERIES, DELIVERY_FEED, MATCH_FEED, MATCHES
from scorebox.session import build_session
from scorebox.sources.archives import read_archive_files
from scorebox.sources.dataset import Dataset
from scorebox.sources.known_aliases import built_in_aliases
from scorebox.sources.landing import get_latest_files, read_match_folder
from scorebox.sources.store import Snapshot, TableStore
from scorebox.streaming import live, match_files, monitoring, running_totals
from scorebox.streaming.runner import StreamJob

STREAMS: dict[str, Callable[[Dataset, TableStore], StreamJob]] = {
    "match-files": lambda data, store: match_files.live_match_tables(
        data.stream(schemas.MATCH_FILES), data.aliases, store
    ),
    "message-log": lambda data, store: monitoring.message_log(
        data.stream(DELIVERY_FEED), store
    ),
    "feed-lag": lambda data, store: monitoring.feed_lag(
        data.stream(DELIVERY_FEED), store
    ),
    "alerts": lambda data, store: monitoring.quality_alerts(
        data.stream(DELIVERY_FEED), data.stream(MATCH_FEED), data.matches, store
    ),
    "scoreboard": lambda data, store: live.live_scoreboard(
        data.stream(DELIVERY_FEED), store
    ),
    "play-sessions": lambda data, store: live.live_play_sessions(
        data.stream(DELIVERY_FEED), store
    ),
    "expected-runs": lambda data, store: live.live_expected_runs(
        data.stream(DELIVERY_FEED), data.deliveries, store
    ),
    "matchups": lambda data, store: running_totals.live_matchups(
        data.stream(DELIVERY_FEED), store
    ),
    "runs-saved": lambda data, store: running_totals.live_runs_saved(
        data.stream(DELIVERY_FEED), data.deliveries, store
    ),
    "venue-rates": lambda data, store: running_totals.live_venue_phase_rates(
        data.stream(DELIVERY_FEED), data.stream(MATCH_FEED), data.aliases, store
    ),
}

_POSITIONAL_ARG_HELP = {
    "source": "folder of <match_id>.json files",
    "archives": "a <competition>.zip file, or a folder that holds such files at any depth",
    "tables": "a store written by a load, or a dataset folder",
    "dataset": "folder of <table>.parquet inputs",
    "store": "folder of the table store to write",
    "folder": "folder for the two CSV exports",
    "statement": "Spark SQL over the tables and marts, with ? for each value",
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored tables from a folder of match files."""
    store = TableStore(spark, args.store)
    _show_summary(
        reload.reload_files(
            _read_match_files(spark, args),
            store,
            _load_aliases(spark, args),
            args.seasons,
        )
    )


def load_archives(spark: SparkSession, args: Namespace) -> None:
    """Serve each competition from its newest sound zip archive; fail if the newest of any was refused."""
    archives = read_archive_files(spark, args.archives)
    tables = reload.reload_archives(
        archives, TableStore(spark, args.store), _load_aliases(spark, args)
    )
    _show_summary(tables)
    _require_latest_downloads_loaded(tables)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Add or replace the matches in a folder of match files, and keep all others."""
    files = _read_match_files(spark, args)
    _show_summary(
        merge.upsert_match_files(
            files, TableStore(spark, args.store), _load_aliases(spark, args)
        )
    )


def merge_feeds(spark: SparkSession, args: Namespace) -> None:
    """Apply both feeds of a dataset to a store. An empty one starts as a copy of the dataset's tables."""
    data = Dataset(spark, args.dataset, args.store)
    store = TableStore(spark, args.store)
    feeds = data.delivery_feed, data.match_feed
    _show_summary(
        feed_merge.merge_feeds(
            *feeds, store, data.aliases, data.deliveries, data.matches
        )
    )


def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply both feeds from the last run's day on, and hold back the deliveries of matches without a match row."""
    data = Dataset(spark, args.dataset, args.store)
    store = TableStore(spark, args.store)
    feeds = data.delivery_feed, data.match_feed
    _show_summary(
        feed_merge.daily_refresh(
            *feeds, store, data.aliases, data.deliveries, data.matches, args.through
        )
    )


def retain(spark: SparkSession, args: Namespace) -> None:
    """Publish only the last seasons of the tables."""
    data = Dataset(spark, args.tables)
    store = TableStore(spark, args.store)
    stored = data.as_stored(DELIVERIES), data.as_stored(MATCHES)
    report = retention.apply_season_retention(
        *stored, store, args.seasons, data.shadowed_matches
    )
    _print_all_rows(report.orderBy(desc("season")))


def tidy(spark: SparkSession, args: Namespace) -> None:
    """Fold each table's batches into one, and list the folders that recent versions no longer use. Deletes nothing."""
    store = TableStore(spark, args.store)
    with store.change() as change:
        upkeep.compact_batches(change)
    for folder in upkeep.find_unreferenced_folders(store, args.keep_versions):
        print(folder)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Reload from a folder of match files, publish the marts and run the checks."""
    files = _read_match_files(spark, args)
    store = TableStore(spark, args.store)
    _show_and_validate_report(
        weekly_refresh(
            files,
            store,
            _load_aliases(spark, args),
            **_build_refresh_options(spark, args),
        )
    )


def refresh_archives(spark: SparkSession, args: Namespace) -> None:
    """Reload from zip archives, publish the marts and run the checks; also fail if a newest download was refused."""
    archives = read_archive_files(spark, args.archives)
    store = TableStore(spark, args.store)
    report = refresh_from_archives(
        archives,
        store,
        _load_aliases(spark, args),
        **_build_refresh_options(spark, args),
    )
    try:
        _require_latest_downloads_loaded(store.snapshot())
    finally:
        _show_and_validate_report(report)


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the data-quality checks."""
    _show_and_validate_report(
        run_all_checks(
            *_load_tables(spark, args),
            _load_aliases(spark, args),
            _load_custom_checks(spark, args),
        )
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the matches that pass the checks, and beside them those that do not, with the reasons."""
    tables = quarantine_failed_matches(
        *_load_tables(spark, args),
        _load_aliases(spark, args),
        TableStore(spark, args.store),
    )
    _show_summary(tables)
    _print_all_rows(
        tables.table(QUARANTINE_TABLES[MATCHES])
        .groupBy("failed_checks")
        .count()
        .orderBy("failed_checks")
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Score the expected-runs model and its baselines on a held-out season."""
    expected_runs.evaluate(
        *_load_tables(spark, args), Holdout(args.train_through, args.test_season)
    ).show(vertical=True)


def rankings(spark: SparkSession, args: Namespace) -> None:
    """Export the batters' runs above expected and the bowlers' runs saved, and show the top ten of each."""
    deliveries, _ = _load_tables(spark, args)
    export.get_top_rankings(
        export.export_player_rankings(deliveries, args.folder)
    ).show(truncate=False)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten dashboard reports for one selection."""
    seasons = SeasonRange(args.first_season, args.last_season)
    selection = Selection(
        seasons,
        args.min_player_balls,
        args.min_venue_matches,
        args.min_matchup_balls,
        args.name,
    )
    print(
        *extract_dashboard(
            *_load_tables(spark, args), TableStore(spark, args.store), selection
        ),
        sep="\n",
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL statement: show the first rows, or write all of them as Parquet."""
    catalog.publish_marts(*_load_tables(spark, args))
    _write_or_show(catalog.run_query(spark, args.statement, args.values), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query: show the first rows, or write all of them as Parquet."""
    _write_or_show(args.name(spark, args.tables), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current. Each stream needs a store of its own."""
    job = STREAMS[args.job](
        Dataset(spark, args.dataset, args.tables), TableStore(spark, args.store)
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up().show(truncate=False)


def _load_tables(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, args.tables)
    return data.deliveries, data.matches


def _read_match_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.from_log:
        return get_latest_files(Dataset(spark, args.source).match_files)
    return read_match_folder(spark, args.source)


def _load_aliases(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.aliases:
        return spark.read.schema(schemas.SCHEMAS[schemas.VENUE_ALIASES]).parquet(
            args.aliases
        )
    return (
        Dataset(spark, args.tables).aliases
        if "tables" in args
        else built_in_aliases(spark)
    )


def _load_custom_checks(spark: SparkSession, args: Namespace) -> list[SqlCheck]:
    return read_sql_checks(spark, args.sql_checks) if args.sql_checks else []


def _build_refresh_options(spark: SparkSession, args: Namespace) -> dict:
    return dict(
        run_id=args.run_id,
        strict=False,
        seasons=args.seasons,
        own_checks=_load_custom_checks(spark, args),
    )


def _require_latest_downloads_loaded(tables: Snapshot) -> None:
    refused = get_latest_downloads(tables.table(reload.DOWNLOAD_LOG)).filter(
        col("verdict") != LOADED
    )
    if not refused.isEmpty():
        _print_all_rows(
            refused.select("competition", "fetched_at", "verdict").orderBy(
                "competition"
            )
        )
        raise quality.LoadRefused(
            "some competitions are not served from their newest download"
        )


def _print_all_rows(rows: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"scorebox.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as unknown:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from unknown


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _show_summary(tables: Snapshot) -> None:
    load_summary(tables.table(DELIVERIES), tables.table(MATCHES)).show()
    if reload.QUARANTINE in tables:
        print(f"files in quarantine: {tables.table(reload.QUARANTINE).count()}")


def _show_and_validate_report(report: DataFrame) -> None:
    report = report.cache()
    report.orderBy("check_no").show(report.count(), truncate=False)
    quality.require_checks_passed(report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorebox", description="Ball-by-ball cricket analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in positionals:
            options.add_argument(name, help=_POSITIONAL_ARG_HELP[name])
        if "source" in positionals:
            options.add_argument(
                "--from-log",
                action="store_true",
                help="source is a dataset with a log of arrivals",
            )
        return options

    def with_aliases(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--aliases",
            help="Parquet table of renamed grounds, in place of the built-in list",
        )
        return options

    seasons_help = "keep only this many of the last calendar years; 0 keeps all"
    with_aliases(command(load, "source", "store")).add_argument(
        "--seasons", type=int, help=seasons_help
    )
    with_aliases(command(load_archives, "archives", "store"))
    with_aliases(command(upsert, "source", "store"))
    command(merge_feeds, "dataset", "store")
    options = command(daily_refresh, "dataset", "store")
    options.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last UTC day to apply, as yyyy-mm-dd",
    )
    command(retain, "tables", "store").add_argument(
        "--seasons", type=int, required=True, help=seasons_help
    )
    command(tidy, "store").add_argument(
        "--keep-versions", type=int, default=10, help="versions still being read"
    )

    checks_help = (
        'JSON file with further checks: [{"name": ..., "sql": ..., "minimum": ...}]'
    )
    for options in (
        command(refresh, "source", "store"),
        command(refresh_archives, "archives", "store"),
    ):
        with_aliases(options).add_argument("--seasons", type=int, help=seasons_help)
        options.add_argument(
            "--run-id",
            help="a retry with the same id skips the stages that were finished",
        )
        options.add_argument("--sql-checks", help=checks_help)
    with_aliases(command(check, "tables")).add_argument(
        "--sql-checks", help=checks_help
    )
    with_aliases(command(quarantine, "tables", "store"))

    options = command(evaluate, "tables")
    options.add_argument("--train-through", type=int, default=Holdout.train_through)
    options.add_argument("--test-season", type=int, default=Holdout.test_season)
    command(rankings, "tables", "folder")

    options = command(dashboard, "tables", "store")
    options.add_argument("--first-season", type=int)
    options.add_argument("--last-season", type=int)
    options.add_argument(
        "--min-player-balls", type=int, default=Selection.min_player_balls
    )
    options.add_argument(
        "--min-venue-matches", type=int, default=Selection.min_venue_matches
    )
    options.add_argument(
        "--min-matchup-balls", type=int, default=Selection.min_matchup_balls
    )
    options.add_argument(
        "--name", help="regular expression for either player of a matchup"
    )

    options = command(sql, "tables", "statement")
    options.add_argument(
        "values",
        nargs="*",
        help="bound as text, which Spark converts where a number is needed",
    )
    options.add_argument("--output", help="a new folder for the whole result")

    options = command(query, "tables")
    options.add_argument(
        "name",
        type=_ready_made,
        help="module and function in scorebox.queries: analysis.batter_form",
    )
    options.add_argument("--output", help="a new folder for the whole result")

    options = command(stream, "dataset", "store")
    options.add_argument("--job", choices=STREAMS, required=True)
    options.add_argument(
        "--tables",
        help="a store written by a load, in place of the dataset's stored tables",
    )
    options.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (quality.ChecksFailed, quality.LoadRefused) as failure:
        print(f"{type(failure).__name__}: {failure}", file=sys.stderr)
        return 1
    return 0
