"""Golden test data: three synthetic matches whose expected statistics were calculated by hand."""

from scorebox.sources.known_aliases import BUILT_IN_ALIASES
from tests.builders import ball, document, innings

FORMER_NAME, CURRENT_NAME, _ = BUILT_IN_ALIASES[0]

_FIRST_INNINGS_OVERS = {
    5: [ball(4), ball(0, 1, extras={"wides": 1}), ball(6, 7, extras={"noballs": 1})],
    6: [ball(0, 2, extras={"legbyes": 2})],
    14: [ball(0, wickets=[{"kind": "caught"}])],
    15: [ball(1, batter="B Two", wickets=[{"kind": "run out"}])],
}
_TWO_OUT_ON_A_WIDE = dict(
    extras={"wides": 1}, wickets=[{"kind": "retired hurt"}, {"kind": "stumped"}]
)
_SECOND_INNINGS_OVERS = {
    0: [
        ball(0, 1, "X Ten", "A One", **_TWO_OUT_ON_A_WIDE),
        ball(2, 2, "Y Six", "A One"),
    ]
}

FILES = {
    "9001.json": document(
        innings(_FIRST_INNINGS_OVERS),
        innings(_SECOND_INNINGS_OVERS, "Blues"),
        dates=["2025-04-01", "2026-04-02"],
        season="2024/25",
        venue=FORMER_NAME,
        city="Northtown",
        toss={"winner": "Blues", "decision": "field"},
        outcome={"winner": "Reds"},
        registry={"people": {"A One": "a1", "X Ten": "x1", "Y Six": "y1"}},
    ),
    "9002.json": document(
        innings({0: [ball(1, batter="A Uno")]}),
        innings({0: [ball(1, 1, "Y Six", "A Uno")]}, "Blues"),
        innings({0: [ball(6, 6, "Y Six", "A Uno")]}, "Blues", super_over=True),
        day="2026-04-05",
        venue="East Park",
        toss={"winner": "Reds", "decision": "bat"},
        outcome={"result": "tie"},
        registry={"people": {"A Uno": "a1", "X Ten": "x1", "Y Six": "y1"}},
    ),
    "9003.json": '{"info": {"dates": ["2023-05-01"], "teams": ["Reds", "Greens"]}}',
}
