"""Synthetic test documents and helpers for checking results."""

import os
import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchledger.llm.side_tables import BROADCAST_BYTES_CONFIG_KEY
from matchledger.llm.vocabularies import DEFAULT_VOCABULARY
from matchledger.sources.tables import create_literal_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta to tu na no nu ka ko ku ma mo mu".split(),
    "bb": "sch ein ung ber lich keit ver pf tz ach".split(),
    "cc": "é eau oi ier ç aux elle que è vi".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! 123",
    "x",
    "naïve 😀 日本語  \x00 end\r\n",
    "\n\n\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a bin bits bucket component component_id count cuts digest group half host id ids kept"
    " lang_pred language length lot matches model n offset parts paths row s score seed slot"
    " source_id spans start text_hash turnout weight words x"
).split()


def words(seed: int, n_words: int, language: str = "aa") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    return " ".join(words(seed, n_words, language))


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with `n_edits` random substitutions, insertions or deletions."""
    rng, result = random.Random(seed), list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(result))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        result[pos : pos + n_deleted] = [f"new{rng.getrandbits(40)}"] * n_inserted
    return result


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns to expose column name collisions."""
    conflicting_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_literal_df(spark, rows, schema)
        .repartition(2)
        .withColumns(conflicting_columns)
    )


@contextmanager
def broadcast_limit(spark: SparkSession, n_bytes: int):
    """Temporarily restrict broadcasting so that small tables use the large-table join strategy."""
    settings = {
        BROADCAST_BYTES_CONFIG_KEY: n_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def in_order(rows) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_edit_distance_row(pattern, text, anchored: bool) -> list[int]:
    """Return the last row of the standard dynamic programming matrix for edit distance."""
    row = [j * anchored for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_symbol != text_symbol),
                )
            )
    return row
