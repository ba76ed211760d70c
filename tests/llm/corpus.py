"""Helpers for building small test corpora. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": dict(doc_id=pa.int64(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "embeddings": dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32())),
    "conversations": dict(
        conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string()
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉÀ ü 😀 x \x00 \x1c y",
    "z" * 70_000,
    "la " * 9_000,
]

# Column names that collide with the operators' own columns, plus some that are awkward to reference.
CONFLICTING_COLUMN_NAMES = """
    block blocks carried component count cue digest document end halves hash item key leader marks matches part parent
    row score shard Size sketch slot start task toxic weight words a.b
    contaminated licences n_removed n_words removed secrets toxicity
""".split()

_SYLLABLES = "ba ce di fo gu ha ké li mo nü pa qui ro sa tu vi".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    content = (text or "").encode()
    return [word.decode() for word in (content.lower() if lower else content).split()]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_df(spark, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_input_columns(df: DataFrame, *replaced_columns: str) -> bool:
    """Check that column names are unique and the conflicting columns, except `replaced_columns`, are unchanged."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in replaced_columns
    ]
    values = {
        value
        for row in df.select(*(f"`{name}`" for name in preserved_columns)).collect()
        for value in row
    }
    return values == {"mine"} and len(set(df.columns)) == len(df.columns)


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write every corpus table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_rows(folder, table_name: str, num_columns: int = 2) -> list[tuple]:
    """Read a table's rows as tuples of the first `num_columns` columns listed in `SCHEMAS`."""
    table = pq.read_table(
        Path(folder, f"{table_name}.parquet"),
        columns=list(SCHEMAS[table_name])[:num_columns],
    )
    return list(zip(*table.to_pydict().values()))


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
