"""Round-trip tests for chat formatting. The turns defined here are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from scorebox.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_turns,
    with_turn_markers,
)
from scorebox.llm.tables import read_table
from scorebox.llm.tokens import load_tokenizer
from tests.compare import to_sorted_tuples, rows_of
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

ADVERSARIAL_FRAGMENTS = [
    "\\",
    "\\\\",
    "<",
    "turn>",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\/turn>",
    "<|endoftext|>",
    " ",
    "\n",
    "😀",
    "ok",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in to_sorted_tuples(
        (*key, role or "", text or "") for *key, role, text in rows
    ):
        conversations[conv_id].append((role, text))

    def compute_digest(conv_id: int | None, turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    return [compute_digest(*conversation) for conversation in conversations.items()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_adversarial_rows() -> list[tuple]:
    """Build turns that mimic special tokens, with nulls, ties, duplicates and a third of rows in one conversation."""
    rng = Random(12)
    texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, "assistant<text>", "\\"]
    conv_ids = [None, *range(80), *[1] * 40]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(-3, 60)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    return rows + rows[:30]


def test_sample_conversations_round_trip(spark, sample_folder, tokenizer):
    examples_df = format_conversations(
        read_table(spark, sample_folder, "conversations"), tokenizer
    )
    digests_df = digest_conversations(examples_df, tokenizer)
    assert rows_of(digests_df.drop("formatted_chars")) == expected_digests(
        corpus.read_rows(sample_folder, "conversations", 4)
    )
    lengths_df = examples_df.selectExpr("conv_id", "length(formatted)")
    assert rows_of(digests_df, "conv_id", "formatted_chars") == rows_of(lengths_df)


@pytest.mark.parametrize("max_turns", [1_024, 4])
def test_text_cannot_inject_turn_markers(uncoalesced, tokenizer, max_turns):
    turns_df = corpus.with_conflicting_columns(
        make_df(uncoalesced, "conversations", make_adversarial_rows())
    )
    digests_df = digest_conversations(
        format_conversations(turns_df, tokenizer, max_turns=max_turns), tokenizer
    )
    assert rows_of(digests_df.drop("formatted_chars")) == expected_digests(
        make_adversarial_rows()
    )


def test_long_conversation_parts_concatenate_to_unsplit_output(uncoalesced, tokenizer):
    turns_df = make_df(uncoalesced, "conversations", make_adversarial_rows()).filter(
        "conv_id = 1"
    )
    (unsplit,) = format_conversations(turns_df, tokenizer).collect()
    parts_df = format_conversations(turns_df, tokenizer, max_turns=4)
    parts = parts_df.selectExpr("*", "spark_partition_id() AS task").collect()
    parts.sort(key=lambda row: (row.section, row.part))
    for column in ("formatted", "input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == list(
            unsplit[column]
        )
    assert (
        len({part.task for part in parts}) > 3
        and max(len(parse_turns(part.formatted)) for part in parts) <= 4
    )


def test_loss_mask_selects_only_assistant_tokens(spark, tokenizer):
    turns_df = make_df(
        spark,
        "conversations",
        [(1, 1, "assistant", " Two <|endoftext|>"), (1, 0, "user", "One and one?")],
    )
    (example,) = format_conversations(turns_df, tokenizer).collect()
    chat_tokenizer = with_turn_markers(tokenizer)
    assert (
        example.formatted
        == r"<turn>user<text>One and one?</turn><turn>assistant<text> Two <\|endoftext|></turn>"
    )
    assert (
        chat_tokenizer.decode(example.input_ids, skip_special_tokens=False)
        == example.formatted
    )
    assert chat_tokenizer.token_to_id("<|endoftext|>") not in example.input_ids
    loss_token_ids = [
        token_id
        for token_id, in_loss in zip(example.input_ids, example.loss_mask)
        if in_loss
    ]
    assert loss_token_ids == tokenizer.encode(r" Two <\|endoftext|>").ids


def test_no_conversations(spark, tokenizer):
    examples_df = format_conversations(make_df(spark, "conversations", []), tokenizer)
    assert digest_conversations(examples_df, tokenizer).collect() == []
