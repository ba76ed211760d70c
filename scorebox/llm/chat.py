"""Format conversations for fine-tuning, with a loss mask aligned to tokens by character offset.

Each turn is rendered as `<turn>role<text>text</turn>`, and the conversation is tokenized once, as the model will see it.
Token spans and training target spans are both sorted, so they are intersected with binary search.
The three markers are registered as special tokens, so no token can cross a text boundary.

Roles and texts are escaped by doubling backslashes and inserting one after the first character of any special token.
This prevents injection of turns or special tokens, and removing the escape characters restores the original text.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from scorebox.llm.arrays import concat_ranges
from scorebox.llm.tables import write_down
from scorebox.session import limit_arrow_batch_size

BEGIN_TURN = "<turn>"
BEGIN_TEXT = "<text>"
END_TURN = "</turn>"
_TURN_PATTERN = re.compile(f"{BEGIN_TURN}(.*?){BEGIN_TEXT}(.*?){END_TURN}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROWS_PER_BATCH = 64

_KEY_FIELDS = [("conv_id", pa.int64()), ("section", pa.int64()), ("part", pa.int32())]
_EXAMPLE_SCHEMA = pa.schema(
    [
        *_KEY_FIELDS,
        ("formatted", pa.string()),
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_sha256", pa.string()),
    ]
    + [(name, pa.int64()) for name in _COUNT_COLUMNS]
)
_DECODED_SCHEMA = pa.schema(
    [*_DIGEST_SCHEMA, *_KEY_FIELDS[1:], ("turns", pa.string()), ("loss", pa.string())]
)


def with_turn_markers(tokenizer: Tokenizer) -> Tokenizer:
    """Return a copy of the tokenizer with turn markers added. Use it to decode `input_ids` and size the vocabulary."""
    chat_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    chat_tokenizer.add_special_tokens([BEGIN_TURN, BEGIN_TEXT, END_TURN])
    # Disable post-processing: it may trim whitespace from token offsets and is not needed here.
    chat_tokenizer.post_processor = None
    return chat_tokenizer


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    target_roles: Collection[str] = ("assistant",),
    max_turns: int = 1_024,
) -> DataFrame:
    """Build `formatted`, `input_ids` and `loss_mask` per conversation from `conv_id`, `turn`, `role` and `text` rows.

    The mask is true for exactly the text tokens of `target_roles`. Null roles and texts are treated as empty. Turns are
    sorted by number (nulls first), then by role and text; duplicate rows are kept as repeated turns. Rows with a null
    `conv_id` form a single conversation.

    Each conversation produces one row with a null `section` and `part` 0. Conversations longer than `max_turns` are
    instead partitioned by turn number into multiple rows; concatenate them in (`section`, `part`) order to reassemble.
    """
    limit_arrow_batch_size(turns.sparkSession)
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), *text_cols
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    turns_with_counts = turns.join(
        write_down(turn_counts.where(col("count") > max_turns)),
        expr("conv_id <=> long_id"),
        "left",
    )
    section = call_function("div", coalesce("turn", lit(1 - 2**63)), lit(max_turns))
    section_if_long = when(col("count").isNotNull(), section).alias("section")
    sectioned_turns = turns_with_counts.select(
        "conv_id", section_if_long, "turn", "role", "text"
    )
    sorted_turns = sectioned_turns.repartition(
        "conv_id", "section"
    ).sortWithinPartitions(*sectioned_turns.columns)

    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(
        with_turn_markers(tokenizer)
    )
    return _map_rows(
        sorted_turns,
        partial(_format_turns, tokenizer_bc, set(target_roles), max_turns),
        _EXAMPLE_SCHEMA,
    )


def digest_conversations(examples: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute checksums and counts per `conv_id` to reconcile formatted conversations with their source.

    `n_turns` and `turns_sha256` (role, newline, text, newline for each turn) come from parsing `formatted`, whose
    length in code points is `formatted_chars`. `loss_chars` and `loss_sha256` cover the tokens selected by the loss
    mask, decoded and unescaped. Text is shuffled only for multi-row conversations, which are hashed incrementally.
    """
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(
        with_turn_markers(tokenizer)
    )
    decoded = _map_rows(
        examples.select(*_EXAMPLE_SCHEMA.names),
        partial(_decode_examples, tokenizer_bc),
        _DECODED_SCHEMA,
    )
    sorted_parts = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    digests = _map_rows(sorted_parts, _merge_decoded_parts, _DIGEST_SCHEMA)
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _format_turns(
    tokenizer_bc: Broadcast,
    target_roles: set[str],
    max_turns: int,
    turns: Iterator[dict],
) -> Iterator[dict]:
    tokenizer = tokenizer_bc.value
    special_tokens = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    ]
    prefix_patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        for token in special_tokens
        if len(token) > 1
    ]
    escape = partial(re.compile("|".join([r"\\", *prefix_patterns])).sub, r"\g<0>\\")

    for (conv_id, section), conversation in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        for part, chunk in enumerate(_chunk_rows(conversation, max_turns)):
            rendered_turns, target_spans, offset = [], [], 0
            for turn in chunk:
                header = BEGIN_TURN + escape(turn["role"]) + BEGIN_TEXT
                text = escape(turn["text"])
                if text and turn["role"] in target_roles:
                    target_spans.append(
                        (offset + len(header), offset + len(header) + len(text))
                    )
                rendered_turns.append(header + text + END_TURN)
                offset += len(rendered_turns[-1])
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                **_encode_with_loss_mask(
                    tokenizer, "".join(rendered_turns), target_spans
                ),
            }


def _encode_with_loss_mask(
    tokenizer: Tokenizer, formatted: str, target_spans: list[tuple[int, int]]
) -> dict:
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    token_starts, token_ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    span_starts, span_ends = np.array(target_spans, np.int64).reshape(-1, 2).T
    start_indices = np.searchsorted(token_ends, span_starts, "right")
    end_indices = np.searchsorted(token_starts, span_ends)
    mask = np.zeros(len(token_starts), bool)
    mask[concat_ranges(start_indices, end_indices - start_indices)] = True
    return {
        "formatted": formatted,
        "input_ids": np.array(encoding.ids, np.int32),
        "loss_mask": mask,
    }


def _decode_examples(
    tokenizer_bc: Broadcast, examples: Iterator[dict]
) -> Iterator[dict]:
    for example in examples:
        turns = parse_turns(example["formatted"])
        target_ids = [
            token_id
            for token_id, is_target in zip(example["input_ids"], example["loss_mask"])
            if is_target
        ]
        target_text = unescape(
            tokenizer_bc.value.decode(target_ids, skip_special_tokens=False)
        )
        decoded = {
            **{name: example[name] for name, _ in _KEY_FIELDS},
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
            "loss": target_text,
            "n_turns": len(turns),
            "loss_chars": len(target_text),
            "formatted_chars": len(example["formatted"]),
        }
        yield (
            _compute_digest(decoded["conv_id"], [decoded])
            if decoded["section"] is None
            else decoded
        )


def _merge_decoded_parts(decoded_rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, is_complete), parts in groupby(
        decoded_rows, lambda row: (row["conv_id"], row["section"] is None)
    ):
        yield from parts if is_complete else [_compute_digest(conv_id, parts)]


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash, counts = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_COUNT_COLUMNS, 0),
    )
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        counts = {name: count + part[name] for name, count in counts.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _map_rows(df: DataFrame, transform, schema: pa.Schema) -> DataFrame:
    """Apply `transform` to each partition's row iterator, converting small batches to Python to limit memory usage."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = _ROWS_PER_BATCH
        slices = (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        for rows in _chunk_rows(
            transform(row for batch_slice in slices for row in batch_slice.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _chunk_rows(rows: Iterator[dict], chunk_size: int) -> Iterator[list[dict]]:
    while chunk := list(islice(rows, chunk_size)):
        yield chunk
