"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from darlake.session import create_local_dataframe

# Column names that the operators use internally, included to test for name collisions.
COLLIDING_COLUMNS = "key row node root found line lines score spans start length piece firsts hit_words n_tokens".split()

Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null ids and texts, empty and blank texts, duplicate rows and ids, and a very long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\n"),
        (9003, "?!"),
        (None, None),
        (None, generate_text(9004, 90)),
        (None, generate_text(9005, 90)),
        *[(9006, generate_text(9006, 90))] * 2,
        (9007, generate_text(9007, 90)),
        (9007, generate_text(9008, 90)),
        (9009, "日本語 😀 Ünïcödé \x00 e\u0301"),
        (9010, generate_text(9010, 40_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus COLLIDING_COLUMNS, each filled with its own column name."""
    schema = {
        "doc_id": "bigint",
        "text": "string",
        **dict.fromkeys(COLLIDING_COLUMNS, "string"),
    }
    return create_local_dataframe(
        spark, [dict(zip(schema, (*row, *COLLIDING_COLUMNS))) for row in rows], schema
    )


def collect_filtered_documents(df: DataFrame) -> list[Document]:
    """Collect (doc_id, text) from a filter's output, asserting that the extra columns are unchanged."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMNS] and all(
        list(row[2:]) == COLLIDING_COLUMNS for row in rows
    )
    return [row[:2] for row in rows]


def split_words(text: str | None) -> list[str]:
    """Split text into words, as a reference implementation of the tokenizer."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(component_by_node, 2):
        if right not in component_by_node[left] and has_edge(left, right):
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
