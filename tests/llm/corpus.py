"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firegrid.llm.tables import COLUMNS
from firegrid.sources.files import table_path

SYLLABLES = "ka lo mi ne ru sa te vo zu pé ña ba do fi gu".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "id value row row_no row_key node words start size score kept host offset length part task "
    "hash digest _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ???",
    "one",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字 🔥🔥\u00a0x \u2003y",
    "it's 'll  two  blanks \n\n\nand lines.\r\nEnd ",
    "<|endoftext|> inside",
    "nul\x00byte",
    "x" * 20_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words formatted as sentences and paragraphs."""
    parts, is_sentence_start = [], True
    for word in words(rng, num_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        parts += [word.capitalize() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
    extra = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    ]
    return df.repartition(3).select("*", *extra)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def to_sorted_tuples(rows: DataFrame | Iterable, *column_names: str) -> list[tuple]:
    """Return rows as sorted tuples for comparison, optionally selecting DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*column_names or "*").collect()
    return sorted(map(tuple, rows), key=repr)


def components(adjacency: Sequence[set[int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = [-1] * len(adjacency)
    for start in range(len(adjacency)):
        stack = [start]
        while stack:
            if labels[node := stack.pop()] < 0:
                labels[node] = start
                stack += adjacency[node]
    return labels


def load_reference_tokenizer(
    name: str, plain_specials: bool = True
) -> tokenizers.Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR`` with the ``tokenizers`` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            if os.path.exists(path := table_path(data_dir, name)):
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()
