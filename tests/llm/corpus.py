"""Synthetic corpus builders and pure Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stockwright.functions.frames import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row document key group node block offset words hash draw copies count total a.b".split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_words(rng: Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.getrandbits(40)}"
    return edited_words


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component. ``edges`` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
