"""User-defined SQL data quality checks on the published tables and marts."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from scorebox.operators.quality import run_checks, build_standard_checks
from scorebox.operators.totals import union_tables
from scorebox.plans.catalog import publish_marts
from scorebox.sources.filesystem import FileSystem

MAX_CONCURRENT_CHECKS = 8
_REPORT_SCHEMA = "check_no int, check_name string, measured double, minimum double, passed boolean, error string"


class SqlCheck(NamedTuple):
    """A numeric scalar query whose result must be exactly 0, or at least `minimum` if that is set."""

    name: str
    sql: str
    minimum: float | None = None


def read_sql_checks(spark: SparkSession, path: str) -> list[SqlCheck]:
    """Read checks from a JSON file containing a list of objects with `name`, `sql` and an optional `minimum`."""
    return [
        SqlCheck(**check)
        for check in json.loads(FileSystem(spark, path).read_text(path))
    ]


def run_sql_checks(
    spark: SparkSession, checks: Sequence[SqlCheck], first_check_no: int = 1
) -> DataFrame:
    """Run the checks against the session's views and return a report. Every check runs even if others fail.

    A null or empty result fails the check. So does a query that raises or returns anything but a numeric scalar; the
    `error` column gives the reason.
    """

    def evaluate_check(check_no: int, check: SqlCheck) -> tuple:
        measured, error = _run_scalar_query(spark, check.sql)
        minimum = None if check.minimum is None else float(check.minimum)
        passed = measured is not None and (
            measured == 0 if minimum is None else measured >= minimum
        )
        return check_no, check.name, measured, minimum, passed, error

    with ThreadPoolExecutor(MAX_CONCURRENT_CHECKS) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(inherit_session(evaluate_check), *args)
            for args in enumerate(checks, first_check_no)
        ]
    return spark.createDataFrame(
        [future.result() for future in futures], _REPORT_SCHEMA
    )


def run_all_checks(
    deliveries: DataFrame,
    matches: DataFrame,
    aliases: DataFrame,
    own: Sequence[SqlCheck] = (),
) -> DataFrame:
    """Check the tables and their marts. In the report, custom checks (`own`) are numbered after the standard ones."""
    standard_report = run_checks(deliveries, matches, aliases)
    if not own:
        return standard_report
    publish_marts(deliveries, matches)
    return union_tables(
        [
            standard_report,
            run_sql_checks(
                deliveries.sparkSession, own, len(build_standard_checks()) + 1
            ),
        ]
    )


def _run_scalar_query(spark: SparkSession, sql: str) -> tuple[float | None, str | None]:
    try:
        # Wrap the SQL in a subquery so it cannot run DDL or DML commands.
        result_df = spark.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)")
        rows = result_df.take(2)
    except Exception as exc:
        # Spark raises many exception types for a bad query, from parse errors to task failures.
        return None, str(exc).strip().partition("\n")[0]
    if (
        len(rows) > 1
        or len(result_df.columns) != 1
        or not isinstance(result_df.schema[0].dataType, NumericType)
    ):
        return None, "the statement must give one number"
    return (float(rows[0][0]) if rows and rows[0][0] is not None else None), None
