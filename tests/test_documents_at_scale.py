"""Test that validation runs on a document's distinct values and still detects one invalid delivery among many."""

from scorebox.sources.documents import parse_documents
from tests import builders as make
from tests.compare import rows_of


def test_plan_extracts_document_values_once(spark):
    parsed = parse_documents(spark.range(1).selectExpr("string(id) AS text"), "text")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(".runs.total") == 1
    assert not any(
        "forall(" in line for line in plan.splitlines() if ".runs.total" in line
    )


def test_detects_single_invalid_delivery_among_many(spark):
    def make_document_ending_with(last_ball: dict | None) -> str:
        return make.document(
            make.innings(
                {
                    **{over: [make.ball(1)] * 6 for over in range(19)},
                    19: [make.ball(1), last_ball],
                }
            )
        )

    # Synthetic documents; the invalid ones are intentionally malformed.
    cases = [
        (make_document_ending_with(make.ball(1)), "valid"),
        (make_document_ending_with(make.ball(1, batter="")), "valid"),
        (make_document_ending_with(make.ball(1, batter="12")), "valid"),
        (make_document_ending_with(make.ball(1, batter=12)), "bad_innings"),
        (make_document_ending_with(make.ball(1, bowler=None)), "bad_innings"),
        (make_document_ending_with(make.ball(None, 0)), "bad_innings"),
        (make_document_ending_with(make.ball(1, wickets=[{}])), "bad_innings"),
        (make_document_ending_with(None), "bad_innings"),
        (make_document_ending_with(make.ball(1, 2**15)), "out_of_range"),
        (make.document(), "valid"),
        (make.document(teams=["Reds", None]), "bad_info"),
        ("{}", "bad_info"),
        ("null", "unreadable"),
        ("", "unreadable"),
        (None, "unreadable"),
    ]
    raw_documents = spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(cases)], "no int, text string"
    )
    verdicts = rows_of(parse_documents(raw_documents, "text"), "no", "verdict")
    assert verdicts == [(i, verdict) for i, (_, verdict) in enumerate(cases)]
