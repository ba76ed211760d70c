"""Builders for test rows, documents and archives. All players, teams, venues and scores are fictional."""

import io
import json
import warnings
import zipfile
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scorebox.schemas import DELIVERIES, MATCHES, SCHEMAS, VENUE_ALIASES

BASE_TIMESTAMP = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def match(match_id="m1", season=2025, **fields) -> dict:
    defaults = dict(venue="East Park", city="Eastby", team1="Reds", team2="Blues")
    outcome = dict(toss_winner="Reds", toss_decision="bat", winner="Reds")
    return {
        "match_id": match_id,
        "season": season,
        "match_date": date(season, 4, 1),
        **defaults,
        **outcome,
        **fields,
    }


def delivery(
    over_no=0, ball_in_over=1, runs=0, *, wide=0, noball=0, out=0, **fields
) -> dict:
    return {
        **dict(
            match_id="m1",
            innings=1,
            batting_team="Reds",
            over_no=over_no,
            ball_in_over=ball_in_over,
        ),
        "phase": ("powerplay", "middle", "death")[(over_no >= 6) + (over_no >= 15)],
        **dict(batter_id="a1", batter="A One", bowler_id="x1", bowler="X Ten"),
        **dict(
            runs_batter=runs,
            runs_total=runs + wide + noball,
            is_wide=wide,
            is_noball=noball,
        ),
        **dict(
            is_legal=int(not wide and not noball), is_wicket=out, is_bowler_wicket=out
        ),
        **fields,
    }


def legal_deliveries(count: int, runs=0, **fields) -> list[dict]:
    return [
        delivery(ball_index // 6, ball_index % 6 + 1, runs, **fields)
        for ball_index in range(count)
    ]


def message(message_id: int, row: dict, retracted=False, **fields) -> dict:
    return {
        "message_id": message_id,
        "received_at": at(message_id),
        "is_retracted": retracted,
        **row,
        **fields,
    }


def ball(runs=0, total=None, batter="A One", bowler="X Ten", **fields) -> dict:
    run_counts = {"batter": runs, "total": runs if total is None else total}
    return {"batter": batter, "bowler": bowler, "runs": run_counts, **fields}


def innings(overs: dict[int, list], team="Reds", **fields) -> dict:
    return {
        "team": team,
        "overs": [
            {"over": over_no, "deliveries": balls} for over_no, balls in overs.items()
        ],
        **fields,
    }


def document(*played, day="2025-04-01", **info) -> str:
    return json.dumps(
        {
            "info": {"dates": [day], "teams": ["Reds", "Blues"], **info},
            "innings": list(played),
        }
    )


def single_over_document(*runs: int, **info) -> str:
    """Build a JSON match document containing a single over."""
    return document(innings({0: [ball(ball_runs) for ball_runs in runs]}), **info)


def arrival(
    file_id: int, file_path: str, file_text: str | None, second: int | None = None
) -> dict:
    arrived_at = at(file_id if second is None else second)
    return dict(
        file_id=file_id, file_path=file_path, arrived_at=arrived_at, file_text=file_text
    )


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def download(
    archive_id: int,
    zip_bytes: bytes | None,
    competition="Cup",
    second: int | None = None,
) -> dict:
    fetched_at = at(archive_id if second is None else second)
    return dict(
        archive_id=archive_id,
        competition=competition,
        fetched_at=fetched_at,
        zip_bytes=zip_bytes,
    )


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_deliveries_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, DELIVERIES, list(rows))


def make_matches_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, MATCHES, list(rows))


def make_aliases_df(spark, *rows: tuple[str, str, str]) -> DataFrame:
    return make_df(
        spark,
        VENUE_ALIASES,
        [dict(zip(SCHEMAS[VENUE_ALIASES].names, row)) for row in rows],
    )


def append_parquet_file(folder, table: str, rows: list[dict]) -> None:
    """Atomically append a Parquet file to a dataset table, so that a running stream never reads a partial file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_dataset(folder, **tables: list[dict]) -> str:
    """Write a dataset with every table and return its path. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def write_files(folder, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)
