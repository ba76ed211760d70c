"""A small synthetic test dataset with a high proportion of edge cases.

Covers null and empty strings, a skewed ID with a third of the deliveries, renamed players, non-BMP Unicode names,
tie-break innings, orphan records, out-of-order and duplicate messages, and deliberately corrupted files and archives.
"""

import json
from functools import cache
from random import Random

from tests import builders as make

TEAMS = ["Reds", "Blues", "Greens", "reds", "Blues ", None]
VENUES = ["East Park"] * 6 + [
    "Old Oval",
    "Mid Oval",
    "100% Dome",
    "1000 Dome",
    "Old Oval, Annexe",
    "",
    None,
]
BATTERS = ["guest"] * 4 + ["a1", "a2", "a3", "ａ", "😀", "", None]
BOWLERS = ["x1", "x1", "x2", "x3", "a1", "Ö", None]
ALIASES = [
    ("Old Oval", "Mid Oval", "Old"),
    ("Mid Oval", "New Oval", "Old"),
    ("100% Dome", "Harbour Dome", "100%"),
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    matches = [
        _generate_match(rng, match_id)
        for match_id in ["419155", "empty", *map(str, range(38))]
    ]
    played_match_ids = ["419155", "orphan", *map(str, range(38))]
    deliveries = [
        row
        for match_id in played_match_ids
        for row in _generate_deliveries(rng, match_id)
    ]
    deliveries.append(
        make.delivery(
            wide=1,
            out=1,
            match_id="wides",
            batter_id="idle",
            bowler_id="wild",
            phase="rain",
        )
    )
    live_rows = [
        row
        for match_id in ["live1", "live2", "live3", "unannounced", "419155"]
        for row in _generate_deliveries(rng, match_id)
    ]
    rows_to_update = rng.sample(deliveries[300:], 80) + deliveries[-1:]
    feed_matches = [
        _generate_match(rng, match_id)
        for match_id in ["live1", "live2", "live3", "orphan", *map(str, range(9))]
    ]
    rng.shuffle(deliveries)
    return dict(
        raw_matches=matches,
        raw_deliveries=deliveries,
        delivery_feed=_add_timestamps(
            rng,
            _generate_feed(
                rng,
                live_rows + rows_to_update,
                lambda row: _generate_delivery_correction(rng, row),
            ),
        ),
        match_feed=_generate_feed(
            rng, feed_matches, lambda row: _generate_match(rng, row["match_id"])
        ),
        match_files=_generate_arrivals(rng),
        match_archives=_generate_downloads(rng),
        venue_aliases=[
            dict(old_venue=old, new_venue=new, stale_text=text)
            for old, new, text in ALIASES
        ],
    )


def _generate_match(rng: Random, match_id: str) -> dict:
    teams = rng.choices(TEAMS, weights=[6, 6, 4, 1, 1, 1], k=2)
    return make.match(
        match_id,
        rng.choice([2015, 2016, 2021, 2022, 2024, 2025, 2025, 2026, 2026, 2027]),
        venue=rng.choice(VENUES),
        team1=teams[0],
        team2=teams[1],
        toss_winner=rng.choice([*teams, *teams, "Strangers", None]),
        toss_decision=rng.choice(["bat", "bat", "field", "field", "Bat", None]),
        winner=rng.choice([*teams, *teams, *teams, "Strangers", None]),
    )


def _generate_deliveries(rng: Random, match_id: str) -> list[dict]:
    rows = []
    for innings_no in (
        [1, 2]
        if match_id == "419155"
        else rng.choice([[1, 2]] * 4 + [[1], [2], [1, 2, 3, 4]])
    ):
        is_full_innings = match_id in ("419155", "live1") or rng.random() < 0.25
        team = rng.choice(TEAMS)
        for over_no in (
            range(22) if is_full_innings else sorted(rng.sample(range(20), 7))
        ):
            for ball_in_over in range(1, rng.choice([7, 7, 8, 9])):
                base_row = make.delivery(
                    over_no,
                    ball_in_over,
                    match_id=match_id,
                    innings=innings_no,
                    batting_team=team,
                )
                rows.append(_generate_delivery_correction(rng, base_row))
    return rows


def _generate_delivery_correction(rng: Random, row: dict) -> dict:
    def generate_name(player_id):
        return rng.choice([f"Val {player_id}"] * 8 + [f'öz, "{player_id}" ', "", None])

    batter_id = rng.choice(BATTERS)
    bowler_id = rng.choice(BOWLERS)
    is_wicket = int(rng.random() < 0.06)
    return make.delivery(
        **{
            column: row[column]
            for column in (
                "match_id",
                "innings",
                "over_no",
                "ball_in_over",
                "batting_team",
            )
        },
        **dict(
            runs=rng.choice([0, 0, 1, 1, 2, 4, 6]),
            out=is_wicket,
            is_bowler_wicket=is_wicket * rng.choice([0, 1, 1]),
        ),
        **dict(wide=int(rng.random() < 0.06), noball=int(rng.random() < 0.03)),
        **dict(
            batter_id=batter_id,
            batter=generate_name(batter_id),
            bowler_id=bowler_id,
            bowler=generate_name(bowler_id) or None,
        ),
    )


def _generate_feed(rng: Random, rows: list[dict], correction_fn) -> list[dict]:
    payloads = rows + [
        correction_fn(row) for row in rng.choices(rows, k=len(rows) // 2 + 10)
    ]
    messages = [
        make.message(message_id, row, retracted=rng.random() < 0.05)
        for message_id, row in enumerate(payloads)
    ]
    messages += [
        make.message(len(payloads) + offset, row, retracted=True)
        for offset, row in enumerate(rows[-3:-1])
    ]
    messages += rng.choices(messages, k=len(messages) // 10)
    return rng.sample(messages, len(messages))


def _add_timestamps(rng: Random, messages: list[dict]) -> list[dict]:
    timestamps = {}
    for message_id in sorted({row["message_id"] for row in messages}):
        event_seconds = 300 * rng.randrange(400)
        lag_seconds = rng.choice([-3.25, 1.5, 600, 600.000001, 90000])
        bowled_at = make.at(event_seconds) if message_id % 9 else None
        timestamps[message_id] = dict(
            bowled_at=bowled_at, received_at=make.at(event_seconds + lag_seconds)
        )
    return [{**row, **timestamps[row["message_id"]]} for row in messages]


def _generate_document(rng: Random) -> str:
    names = ["A One", "B Two", "É Trois ", "X Ten", "a.b", ""]

    def generate_ball() -> dict:
        extras = rng.choice(
            [None] * 4
            + [{}, {"wides": 0}, {"noballs": 1, "byes": 4}, {"legbyes": None}]
        )
        wicket_kinds = rng.choice(
            [[]] * 6
            + [["caught"], ["run out"], ["retired hurt", "stumped"], ["Run out"], [""]]
        )
        wickets = [{"kind": kind} for kind in wicket_kinds]
        return make.ball(
            rng.randrange(7),
            7,
            *rng.choices(names, k=2),
            extras=extras,
            wickets=wickets,
        )

    def generate_innings() -> dict:
        over_numbers = rng.sample(range(20), rng.randrange(5))
        overs = {
            over_no: [generate_ball() for _ in range(rng.randrange(8))]
            for over_no in over_numbers
        }
        return (
            {"super_over": True}
            if rng.random() < 0.15
            else make.innings(overs, rng.choice(["Reds", ""]))
        )

    text = make.document(
        *(generate_innings() for _ in range(rng.choice([0, 2, 2, 3]))),
        day=rng.choice(
            [
                "2019-12-31",
                "2021-01-01",
                "2022-06-01",
                "2024-02-29",
                "2026-05-05",
                "2025-02-29",
            ]
        ),
        venue=rng.choice(VENUES[4:]),
        toss=rng.choice(
            [None, {"winner": "Blues", "decision": "field"}, {"winner": "blues"}]
        ),
        outcome=rng.choice([{"result": "tie"}, {"winner": "Reds"}, {"winner": ""}]),
        registry={
            "people": {
                name: rng.choice(["p1", name.lower(), ""])
                for name in rng.sample(names, 3)
            }
        },
    )
    wrong_type_json = text.replace('"total": 7', '"total": "7"')
    corrupt_over_json = text.replace('"over": 1', '"over": ')
    if rng.random() < 0.2:
        return rng.choice(
            [text[:-9], None, "", "[]", wrong_type_json, corrupt_over_json]
        )
    return json.dumps(json.loads(text), indent=rng.choice([None, 1]))


def _generate_arrivals(rng: Random) -> list[dict]:
    paths = [f"{name}.json" for name in ["orphan", "empty", "1.v2", *range(30, 50)]]
    paths += ["drafts/31.json", "32.JSON", "33.json.tmp", "notes.txt"]
    return [
        make.arrival(
            file_id, rng.choice(paths), _generate_document(rng), rng.randrange(4)
        )
        for file_id in range(70)
    ]


def _generate_downloads(rng: Random) -> list[dict]:
    documents = [
        make.single_over_document(*range(num_balls), venue=rng.choice(VENUES[4:]))
        for num_balls in range(4)
    ] + [make.document()]
    names = [
        "1.json",
        "2.json",
        "deep/er/3.json",
        "4.v2.json",
        "again/1.json",
        "ABOUT.txt",
        "deep/",
        "5.JSON",
    ]
    downloads = []
    for archive_id in range(40):
        members = [
            (name, rng.choice(documents))
            for name in rng.sample(names, rng.randrange(6))
        ]
        bad_members = rng.choice(
            [[]] * 6
            + [[("2.json", documents[1])], [("9.json", "{}")], [("9.json", b"\xff")]]
        )
        content = make.make_zip(*members, *bad_members)
        content = rng.choice(
            [content] * 12
            + [None, b"not a zip", content[:-5], content.replace(b"Reds", b"Rads")]
        )
        competition = rng.choice(
            ["Cup", "Cup", "Shield", "Série", f"One-off {archive_id}"]
        )
        downloads.append(
            make.download(archive_id, content, competition, rng.randrange(9))
        )
    return downloads
