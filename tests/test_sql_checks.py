"""Tests for user-defined SQL data quality checks."""

import pytest

from scorebox.operators.quality import ChecksFailed, require_checks_passed
from scorebox.plans.sql_checks import SqlCheck, run_all_checks
from tests.builders import (
    make_aliases_df,
    make_deliveries_df,
    delivery,
    match,
    make_matches_df,
)

# Maps each check to its expected (measured value, passed, has error).
EXPECTED_CHECK_RESULTS = {
    SqlCheck("zero", "SELECT count(*) FROM raw_deliveries WHERE runs_total > 6;"): (
        0,
        True,
        False,
    ),
    SqlCheck("not zero", "SELECT -sum(runs) FROM batter_season -- a remark"): (
        -4,
        False,
        False,
    ),
    SqlCheck(
        "at the minimum",
        "WITH best AS (SELECT * FROM matchups) SELECT max(runs) FROM best",
        4,
    ): (4, True, False),
    SqlCheck("below the minimum", "SELECT 0.5", 0.75): (0.5, False, False),
    SqlCheck("a minimum of zero", "SELECT 3", 0): (3, True, False),
    SqlCheck("null", "SELECT sum(runs) FROM matchups WHERE false"): (
        None,
        False,
        False,
    ),
    SqlCheck("no row", "SELECT 0 WHERE false"): (None, False, False),
    SqlCheck("two rows", "SELECT explode(array(0, 0))"): (None, False, True),
    SqlCheck("two columns", "SELECT 0 AS a, 0 AS b"): (None, False, True),
    SqlCheck("text", "SELECT '0'"): (None, False, True),
    SqlCheck("misspelt", "SELEC 0"): (None, False, True),
    SqlCheck("unknown table", "SELECT count(*) FROM teas"): (None, False, True),
    SqlCheck("failing task", "SELECT sum(1 / is_wide) FROM raw_deliveries"): (
        None,
        False,
        True,
    ),
    SqlCheck("a command", "DROP VIEW matchups"): (None, False, True),
}


def test_custom_checks_are_included_in_report_and_overall_status(spark):
    tables = (
        make_deliveries_df(spark, delivery(runs=4)),
        make_matches_df(spark, match()),
        make_aliases_df(spark),
    )
    report = run_all_checks(*tables, own=list(EXPECTED_CHECK_RESULTS))
    rows = report.orderBy("check_no").collect()
    assert [row.check_no for row in rows] == list(
        range(1, 12 + len(EXPECTED_CHECK_RESULTS))
    )
    assert [(row.measured, row.passed, bool(row.error)) for row in rows[11:]] == list(
        EXPECTED_CHECK_RESULTS.values()
    )
    assert spark.table("matchups").count() == 1
    with pytest.raises(
        ChecksFailed,
        match="matches stored: 1.0; check 13, not zero: -4.0; .* check 25, a command",
    ):
        require_checks_passed(report)
