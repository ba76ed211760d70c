"""Tests for match document validation. The malformed documents are synthetic test data."""

import json

import pytest

from scorebox.operators.flatten import flatten_deliveries
from scorebox.plans.reload import QUARANTINE
from scorebox.plans.screening import validate_arrivals
from scorebox.schemas import MATCH_FILES
from scorebox.sources.documents import parse_documents
from scorebox.sources.landing import get_current_documents
from tests.builders import (
    arrival,
    ball,
    document,
    make_df,
    innings,
    single_over_document,
)
from tests.compare import rows_of

VALID_DOCUMENT = single_over_document(1, 4)


def make_document_with_ball(**fields) -> str:
    return document(innings({0: [{**ball(), **fields}]}))


def make_document_with_overs(*overs) -> str:
    return document({"team": "Reds", "overs": list(overs)})


CASES = {
    "valid": {
        "on many lines": "\n "
        + json.dumps(json.loads(VALID_DOCUMENT), indent=2)
        + "\r\n",
        "no innings": json.dumps({"info": json.loads(VALID_DOCUMENT)["info"]}),
        "null innings": json.dumps(
            {"info": json.loads(VALID_DOCUMENT)["info"], "innings": None}
        ),
        "no team without deliveries": document(
            {"overs": []}, {"overs": [{"over": 0, "deliveries": []}]}
        ),
        "anything in a super over": document(
            {"super_over": True, "overs": [7, {"over": "x"}]}, innings({0: [ball()]})
        ),
        "empty names": make_document_with_ball(
            batter="", bowler="", wickets=[{"kind": ""}]
        ),
        "names that look like other values": make_document_with_ball(
            batter="7", bowler="[X]", wickets=[{"kind": "true"}]
        ),
        "a team that looks like a number": document(teams=["1860", "-"]),
        "optional fields of other types": document(
            toss="heads", outcome=[1], registry={"people": []}
        ),
        "empty teams": document(teams=["", ""]),
        "a bad second date": document(dates=["2024-02-29", 7]),
        "unknown fields": make_document_with_ball(review={"by": ["Reds", 1.5]}),
        "a repeated key": VALID_DOCUMENT.replace(
            '"teams"', '"city": "A", "city": "B", "teams"'
        ),
        "a repeated key beside a name like a number": make_document_with_ball(
            batter="7", x=1
        ).replace('"x"', '"x": 0, "x"'),
        "the same over in two innings": document(
            innings({3: [ball()]}), innings({3: [ball()]})
        ),
    },
    "unreadable": {
        "null": None,
        "empty": "",
        "blank": " \n",
        "cut off": VALID_DOCUMENT[:-1],
        "trailing text": VALID_DOCUMENT + " x",
        "trailing bracket": VALID_DOCUMENT + "]",
        "two documents": VALID_DOCUMENT + VALID_DOCUMENT,
        "two documents with a comma": VALID_DOCUMENT + "," + VALID_DOCUMENT,
        "a list": f"[{VALID_DOCUMENT}]",
        "a number": "7",
        "cut off after a wrong field": make_document_with_ball(runs="four")[:-3],
        "a JSON null": "null",
        "a string": json.dumps(VALID_DOCUMENT),
        "single quotes": VALID_DOCUMENT.replace('"', "'"),
        "a raw tab in a name": VALID_DOCUMENT.replace("A One", "A\tOne"),
        "not a number": document(rainfall=float("nan")),
        "a trailing field": VALID_DOCUMENT + ', "more": 1',
    },
    "bad_info": {
        "no info": "{}",
        "info of another type": '{"info": []}',
        "no dates": document(dates=[]),
        "a day that never was": document(day="2025-02-29"),
        "a short month": document(day="2025-4-01"),
        "a time of day": document(day="2025-04-01T10:00"),
        "a line break after the date": document(day="2025-04-01\n"),
        "one team": document(teams=["Reds"]),
        "a null team": document(teams=["Reds", None, "Blues"]),
        "a number as team": document(teams=["Reds", 11]),
        "a repeated key beside a wrong team": document(teams=["Reds", 11], x=1).replace(
            '"x"', '"x": 0, "x"'
        ),
        "before bad innings": document({}, teams=[]),
    },
    "bad_innings": {
        "no overs": document({"team": "Reds"}),
        "a number as innings": document(1),
        "a number as batting team": document(innings({0: [ball()]}, team=11)),
        "an object as bowler": make_document_with_ball(bowler={"name": "X Ten"}),
        "a truth value as kind": make_document_with_ball(wickets=[{"kind": False}]),
        "a null innings": document(None),
        "innings of another type": json.dumps(
            {"info": json.loads(VALID_DOCUMENT)["info"], "innings": {"first": 1}}
        ),
        "super over as text": document({"super_over": "true"}),
        "no team": document(innings({0: [ball()]}, team=None)),
        "no over number": make_document_with_overs({"deliveries": []}),
        "a fraction as over": make_document_with_overs({"over": 1.5, "deliveries": []}),
        "an over beyond any int": make_document_with_overs(
            {"over": 2**31, "deliveries": []}
        ),
        "a repeated key beside a wrong type": make_document_with_ball(
            batter=12
        ).replace('"runs"', '"x": 1, "x": 2, "runs"'),
        "a repeated key inside a wrong type": make_document_with_ball(
            batter={"x": 1}
        ).replace('"x": 1', '"x": 1, "x": 2'),
        "no deliveries": make_document_with_overs({"over": 0}),
        "a number as delivery": make_document_with_overs(
            {"over": 0, "deliveries": [4, ball()]}
        ),
        "no bowler": make_document_with_ball(bowler=None),
        "a number as batter": make_document_with_ball(batter=7),
        "runs as text": make_document_with_ball(runs={"batter": "4", "total": 4}),
        "runs as truth value": make_document_with_ball(
            runs={"batter": 1, "total": True}
        ),
        "a wicket without kind": make_document_with_ball(
            wickets=[{"kind": "bowled"}, {}]
        ),
        "a text as wicket": make_document_with_ball(wickets=["bowled"]),
        "before a repeated over": make_document_with_overs(
            {"over": 0, "deliveries": []}, {"over": 0, "deliveries": [{}]}
        ),
    },
    "repeated_over": {
        "even without deliveries": make_document_with_overs(
            *[{"over": 2, "deliveries": []}] * 2
        )
    },
    "out_of_range": {
        "an over too large to store": make_document_with_overs(
            {"over": 40000, "deliveries": []}
        ),
        "a total too large to store": make_document_with_ball(
            runs={"batter": 0, "total": 40000}
        ),
    },
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(case, text) for cases in CASES.values() for case, text in cases.items()]
    parsed = parse_documents(
        spark.createDataFrame(rows, "name string, text string"), "text"
    )
    return dict(rows_of(parsed, "name", "verdict"))


@pytest.mark.parametrize(
    "verdict, case",
    [(verdict, case) for verdict, cases in CASES.items() for case in cases],
)
def test_verdict(verdicts, verdict, case):
    assert verdicts[case] == verdict


def test_latest_version_takes_precedence_even_if_invalid(spark):
    arrivals = [
        arrival(1, "spoilt.json", VALID_DOCUMENT),
        arrival(2, "spoilt.json", "{"),
        arrival(3, "by.time.json", single_over_document(3), second=9),
        arrival(4, "by.time.json", single_over_document(4), second=8),
        arrival(5, "by id.json", single_over_document(5), second=0),
        arrival(6, "by id.json", single_over_document(6), second=0),
    ]
    deliveries = flatten_deliveries(
        get_current_documents(make_df(spark, MATCH_FILES, arrivals))
    )
    assert rows_of(deliveries, "match_id", "runs_total") == [
        ("by id", 6),
        ("by.time", 3),
    ]


def test_escaped_and_unescaped_unicode_is_preserved(spark):
    name = "Zoë Ćirić 😀"
    escaped = document(
        innings({0: [ball(batter=name)]}), registry={"people": {name: "z1"}}
    )
    unescaped = json.dumps(json.loads(escaped), ensure_ascii=False)
    arrivals = [arrival(1, "1.json", escaped), arrival(2, "2.json", unescaped)]
    deliveries = flatten_deliveries(
        get_current_documents(make_df(spark, MATCH_FILES, arrivals))
    )
    assert rows_of(deliveries, "batter_id", "batter") == [("z1", name)] * 2


def test_tolerated_type_mismatches_do_not_affect_later_fields(spark):
    malformed_super_over = {
        "super_over": True,
        "overs": [7, [{"over": 1}], {"over": "x", "deliveries": {"batter": []}}],
    }
    text = document(
        malformed_super_over,
        innings({0: [ball(0, 1, extras={"wides": "one"}), ball(4)]}),
        toss=["heads"],
        venue="Here",
    )
    deliveries = flatten_deliveries(
        get_current_documents(make_df(spark, MATCH_FILES, [arrival(1, "1.json", text)]))
    )
    assert rows_of(deliveries, "innings", "ball_in_over", "is_wide", "runs_total") == [
        (2, 1, 1, 1),
        (2, 2, 0, 4),
    ]


def test_skipping_super_over_preserves_innings_numbers(spark):
    text = document(
        innings({0: [ball(1)]}),
        innings({0: [ball(6)]}, super_over=True),
        innings({0: [ball(2)]}),
    )
    deliveries = flatten_deliveries(
        get_current_documents(make_df(spark, MATCH_FILES, [arrival(1, "1.json", text)]))
    )
    assert rows_of(deliveries, "innings", "runs_total") == [(1, 1), (3, 2)]


def test_validation_quarantines_only_invalid_match_files(spark, store):
    files = [
        ("1.json", "{"),
        ("1.json", VALID_DOCUMENT),
        ("a/2.json", "{"),
        ("3.JSON", ""),
    ]
    arrivals = [arrival(file_id, *file) for file_id, file in enumerate(files, 1)]
    verdicts = validate_arrivals(make_df(spark, MATCH_FILES, arrivals), store)
    assert rows_of(verdicts, "file_id", "verdict") == [
        (1, "unreadable"),
        (2, "valid"),
        (3, "skipped"),
        (4, "skipped"),
    ]
    assert rows_of(store.table(QUARANTINE), "file_path", "file_text", "verdict") == [
        ("1.json", "{", "unreadable")
    ]


def test_out_of_range_document_is_reported_valid_but_quarantined(spark, store):
    arrivals = make_df(
        spark, MATCH_FILES, [arrival(1, "1.json", document(innings({40000: [ball()]})))]
    )
    assert rows_of(validate_arrivals(arrivals, store), "verdict") == [("valid",)]
    assert rows_of(store.table(QUARANTINE), "verdict") == [("out_of_range",)]
    assert flatten_deliveries(get_current_documents(arrivals)).isEmpty()
