"""Fuzz the parser with randomly mutated synthetic documents, comparing it to a plain Python reference implementation."""

import json
import re
from copy import deepcopy
from datetime import date
from random import Random

from scorebox.operators.flatten import flatten_deliveries
from scorebox.sources.documents import parse_documents, filter_valid_documents
from tests import golden
from tests.compare import to_sorted_tuples, rows_of

NUM_MUTATED_DOCUMENTS = 4000
FUZZ_VALUES = [
    None,
    0,
    5,
    -1,
    1.5,
    10**30,
    True,
    "",
    "5",
    "é",
    [],
    [1],
    [None],
    [[]],
    [{}],
    {},
    {"over": 1},
]


def make_mutated_document(rng: Random) -> str:
    document = json.loads(rng.choice(list(golden.FILES.values())[:2]))
    for _ in range(rng.choice([1, 1, 2, 3])):
        container, key = rng.choice(list(iter_json_locations(document)))
        mutation = rng.choice(["replace", "replace", "remove", "repeat"])
        if mutation == "remove":
            del container[key]
        elif mutation == "repeat" and isinstance(container, list):
            container.append(deepcopy(container[key]))
        else:
            container[key] = deepcopy(rng.choice(FUZZ_VALUES))
    text = json.dumps(document, sort_keys=rng.random() < 0.5)
    if rng.random() < 0.25:
        offset = rng.choice(
            [0, len(text) - 1, len(text), *rng.sample(range(len(text)), 5)]
        )
        text = (
            text[:offset]
            + rng.choice(["", *'{}[],:"\\ 1'])
            + text[offset + rng.choice([0, 1, 9999]) :]
        )
    return text


def iter_json_locations(value):
    keys = (
        value
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    )
    for key in keys:
        yield value, key
        yield from iter_json_locations(value[key])


def field(container, key, expected_type: type):
    value = container[key]
    assert type(value) is expected_type and (
        expected_type is not int or abs(value) < 2**15
    )
    return value


def validate_document(text: str) -> tuple[str, list]:
    """Return the validation verdict and the innings, over, position, batter and runs of each delivery."""
    verdict = "unreadable"
    deliveries = []
    over_keys = []
    try:
        document = field([json.loads(text)], 0, dict)

        verdict = "bad_info"
        match_date = field(document["info"], "dates", list)[0]
        teams = field(document["info"], "teams", list)
        assert re.fullmatch(r"\d{4}-\d\d-\d\d", match_date) and date.fromisoformat(
            match_date
        )
        assert [type(team) for team in teams[:2]] == [str, str]

        verdict = "bad_innings"
        all_innings = (
            [] if document.get("innings") is None else field(document, "innings", list)
        )
        for innings_no, innings in enumerate(all_innings, 1):
            for over in (
                []
                if innings.get("super_over") is True
                else field(innings, "overs", list)
            ):
                over_keys.append((innings_no, field(over, "over", int)))
                for position, ball in enumerate(field(over, "deliveries", list), 1):
                    wickets = (
                        ball["wickets"] if isinstance(ball.get("wickets"), list) else []
                    )
                    for container, key in [
                        (innings, "team"),
                        (ball, "bowler"),
                        *((w, "kind") for w in wickets),
                    ]:
                        field(container, key, str)
                    runs = [
                        field(ball["runs"], key, int) for key in ("batter", "total")
                    ]
                    deliveries.append(
                        (
                            *over_keys[-1],
                            position,
                            field(ball, "batter", str) or None,
                            *runs,
                        )
                    )
    except (AssertionError, AttributeError, LookupError, TypeError, ValueError):
        return verdict, []
    return (
        ("valid", deliveries)
        if len(set(over_keys)) == len(over_keys)
        else ("repeated_over", [])
    )


def test_verdicts_and_deliveries_match_reference_implementation(spark):
    rng = Random(11)
    texts = {str(i): make_mutated_document(rng) for i in range(NUM_MUTATED_DOCUMENTS)}
    expected = {match_id: validate_document(text) for match_id, text in texts.items()}
    parsed_df = parse_documents(
        spark.createDataFrame(list(texts.items()), "match_id string, text string"),
        "text",
    )

    verdicts = dict(rows_of(parsed_df, "match_id", "verdict"))
    assert [
        (verdict, texts[key])
        for key, verdict in verdicts.items()
        if verdict != expected[key][0]
    ] == []
    assert len(set(verdicts.values())) == 5

    columns = (
        "match_id",
        "innings",
        "over_no",
        "ball_in_over",
        "batter",
        "runs_batter",
        "runs_total",
    )
    expected_deliveries = to_sorted_tuples(
        (match_id, *row) for match_id, (_, rows) in expected.items() for row in rows
    )
    assert (
        rows_of(flatten_deliveries(filter_valid_documents(parsed_df)), *columns)
        == expected_deliveries
    )
