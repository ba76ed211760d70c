"""Test secret scanning against a Python regex reference implementation. All credentials here are fake."""

import hashlib
import re
from random import Random

import pytest

from scorebox.llm import credentials, queries
from scorebox.llm.credentials import find_secrets, redact_secrets
from tests.compare import to_sorted_tuples, rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

ACCESS = "AKIA" + "TEST" * 4
OPAQUE = "MadeUp/4" * 5
HEX = "0123abcd" * 3
CONTEXTUAL_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *("Token", "API_KEY", "apikey", "passwd", "ſecret", "😀é", "abc", "x" * 9),
    *("=", " : ", "'", '"', " ", " ", "\n", "\n\n"),
    *(
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        f" {OPAQUE} ",
        " user=nobody ",
        " https://db.example/x ",
        "\n[other]\n",
    ),
]


def find_contextual_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in CONTEXTUAL_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def jumble() -> list[tuple]:
    rng = Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(400)]
    return list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "token: token : abcdefg",
                f"{HEX} " * 3_000,
                "a" * 50_000,
            ]
        )
    )


@pytest.fixture(params=["sample", "jumble", "empty"])
def folder(request, sample_folder, tmp_path) -> str:
    rows = jumble() if request.param == "jumble" else []
    return (
        sample_folder
        if request.param == "sample"
        else corpus.write_corpus(tmp_path, documents=rows)
    )


def test_contextual_spans_are_always_reported(spark, folder):
    results_by_id = {
        row.doc_id: row for row in queries.secret_scan(spark, folder).collect()
    }
    texts = dict(corpus.read_rows(folder, "documents"))
    assert results_by_id.keys() == texts.keys()
    for doc_id, row in results_by_id.items():
        expected = [
            ":".join(map(str, span)) for span in find_contextual_spans(texts[doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in CONTEXTUAL_PATTERNS
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(CONTEXTUAL_PATTERNS))
        ] == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    folder = corpus.write_corpus(
        tmp_path, documents=[(1, f"😀 token = '{HEX}' user=nobody")]
    )
    (row,) = queries.secret_scan(spark, folder).collect()
    assert row.spans == "assign:2:35,hex:11:35,account:42:48"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()


SECRET_PAIRING_CASES = {
    "a lone weak secret": (OPAQUE, []),
    "a secret after its identifier": (f"{ACCESS}\n{OPAQUE}", ["access", "opaque"]),
    "a secret before its identifier": (f"{OPAQUE} {ACCESS}", ["opaque", "access"]),
    "just within reach": (ACCESS + "é" * 256 + OPAQUE, ["access", "opaque"]),
    "a telling part beyond the reach": (
        ACCESS + "é" * 257 + OPAQUE,
        ["access", "opaque"],
    ),
    "a long section": (
        ACCESS + "\nretries = 3" * 500 + f"\naws_secret_access_key = {OPAQUE}",
        ["access", "opaque"],
    ),
    "a user far before the password": (
        "user=nobody" + "é" * 5_000 + " password=made-up",
        ["account", "assign"],
    ),
    "two weak parts just within reach": (
        "user=nobody" + "é" * 256 + OPAQUE,
        ["account", "opaque"],
    ),
    "two weak parts just out of reach": ("user=nobody" + "é" * 257 + OPAQUE, []),
    "another paragraph": (f"{ACCESS}\r\n \r\n{OPAQUE}", ["access"]),
    "another section": (f"{ACCESS}\n[other]\n{OPAQUE}", ["access"]),
    "all three parts": (
        "host: db.example\nuser: nobody\npassword: made-up",
        ["host", "account", "assign"],
    ),
    "two weak parts": (f"https://db.example/x {OPAQUE}", ["url", "opaque"]),
    "no secret among the parts": ("user=nobody at https://db.example/x", []),
    "two secrets": (f"{HEX} {OPAQUE}", ["hex"]),
    "a secret that is too short": ("user=nobody token=abc", []),
}


def test_weak_candidates_require_a_complementary_match(spark):
    result_df = find_secrets(
        make_documents_df(
            spark, [(1, text, case) for case, (text, _) in SECRET_PAIRING_CASES.items()]
        )
    )
    assert dict(result_df.select("lang", "secrets.kind").collect()) == {
        case: kinds for case, (_, kinds) in SECRET_PAIRING_CASES.items()
    }


@pytest.mark.parametrize("reach", [0, 25])
def test_interval_join_matches_brute_force(uncoalesced, reach):
    candidates_df = credentials._find_candidates(
        make_documents_df(uncoalesced, jumble()[:400]), credentials.SECRET_PATTERNS
    )
    linked_df = credentials._link_candidates(candidates_df, reach)
    assert not corpus.has_python_operator(linked_df)
    candidates_by_scope = {}
    for row in linked_df.collect():
        candidates_by_scope.setdefault((row.document, row.scope), []).append(row)
    for candidates in candidates_by_scope.values():
        for candidate in candidates:
            others = [
                other
                for other in candidates
                if (other.role == "secret") != (candidate.role == "secret")
            ]
            is_near = any(
                max(candidate.start - other.end, other.start - candidate.end) <= reach
                for other in others
            )
            assert candidate.linked == (
                is_near or any(not (candidate.weak and other.weak) for other in others)
            )
    assert {
        row.linked for candidates in candidates_by_scope.values() for row in candidates
    } == {True, False}


def test_redaction_handles_edge_cases_and_conflicting_columns(spark):
    cases = [
        (None, f"é😀 token = '{HEX}x' and {ACCESS}.", "é😀 token = '#' and #."),
        (1, ACCESS + HEX, "#"),
        (1, ACCESS + HEX, "#"),
        (1, f"secret=x{HEX}x{HEX}x é", "secret=# é"),
        (1, ACCESS + "é" * 300 + OPAQUE, "#" + "é" * 300 + "#"),
        (1, "nothing here", "nothing here"),
        (2, "", ""),
        (None, None, None),
    ]
    documents_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    redacted_df = redact_secrets(documents_df, placeholder="#")
    assert rows_of(redacted_df, "doc_id", "text") == to_sorted_tuples(
        (doc_id, text) for doc_id, _, text in cases
    )
    assert corpus.preserves_input_columns(
        redacted_df, "secrets"
    ) and not corpus.has_python_operator(redacted_df)
