"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "  Two  words ",
    "Ünï Çode \N{NO-BREAK SPACE}x \N{PACKAGE} 中文没有空格 İı ΟΔΟΣ \N{IDEOGRAPHIC SPACE} y",
    "nul\x00 and \x1f\x7f \x85 controls",
    "it's 3.14, isn't it?\n\n  Yes;\r\n \n",
    "<s> </s> <unk> <0x41> a  <|endoftext|> b",
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "word bits identity score node row number target block tile count key term position doc_no "
    "component_id fingerprint shard slot token_ids toxic rows a.b"
).split()

_SYLLABLES = "ba ko mi ru sen tal vo wex yi zu dra fel gon hil".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words, with shorter words repeating more often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def with_sequential_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Return (id, text) rows with sequential IDs starting at zero."""
    return list(enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that collide with internal names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return frame(spark, schema, rows).coalesce(3).withColumns(extra_columns)
