"""Helpers for building small test corpora."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feedlens.llm.tables import CORPUS_SCHEMAS
from feedlens.llm.tokens import DEFAULT_TOKENIZER
from tests.support import arrow_table, frame


def random_prose(
    seed: int, num_words: int = 200, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words, with several sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    separators = (
        ".\n" if n % 36 == 35 else ". " if n % 12 == 11 else " "
        for n in range(num_words)
    )
    return "".join(word + sep for word, sep in zip(words, separators)).strip()


LONG_TEXT = random_prose(1001, 100_000)

ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  Words",
    "?!... 123",
    "ÉTÉ été Straße İ 漢字 🙂🙂 é x\x85y\x1cz",
    "a\0b \r\n c\r\n c\r\n",
    "same " * 300,
    "x" * 20_000,
    LONG_TEXT,
]

# The edge-case texts, plus a duplicate row, an ID with two different texts, and null IDs.
ODD_ROWS = [
    *enumerate(ODD_TEXTS),
    (3, "one"),
    (4, random_prose(1002)),
    (None, random_prose(1003)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional language."""
    return frame(spark, CORPUS_SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in (*column_names.split(), "a.b c")}
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet files. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
