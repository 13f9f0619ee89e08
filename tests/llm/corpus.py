"""Small test corpora. All text is synthetic."""

import os
import random

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from schoolpulse.llm.encoding import DEFAULT_TOKENIZER
from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "spans",
    "key",
    "count",
    "start",
    "ids",
    "fingerprint",
    "features",
)


def generate_text(seed, num_words=80):
    """Generate words from random syllables. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pé", "du"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows():
    """Return null, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "One"),
        (905, "ÉLAN 🌱\0 a\N{NO-BREAK SPACE}b \r\n<|endoftext|> it's"),
        (906, generate_text(906, 12_000)),
        (None, generate_text(907)),
        (None, generate_text(908)),
        (909, generate_text(909)),
        (909, generate_text(909)),
        (909, generate_text(910)),
    ]


def table(spark, schema_ddl, rows=()):
    """Create a DataFrame coalesced to two partitions, filling omitted columns with null."""
    return make_df(spark, StructType.fromDDL(schema_ddl), rows).coalesce(2)


def make_documents_df(spark, rows=()):
    """Create a documents DataFrame with extra columns that collide with intermediate columns."""
    return table(
        spark,
        DOCUMENTS_SCHEMA
        + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS),
        rows,
    )


def tokenizer():
    """Load the default tokenizer for encoding whole texts."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def apply_text_edits(text, edits):
    """Apply edits per character, inserting before ``start`` and deleting ``[start, end)``."""
    insertions = [""] * (len(text) + 1)
    deleted_offsets = set()
    for start, end, replacement in sorted(set(edits)):
        insertions[min(max(start, 0), len(text))] += replacement
        deleted_offsets.update(range(start, end))
    remaining_chars = [
        "" if offset in deleted_offsets else char for offset, char in enumerate(text)
    ]
    return "".join(map(str.__add__, insertions, [*remaining_chars, ""]))


def run_sql(sql, **tables):
    """Run a DuckDB query against the given DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
