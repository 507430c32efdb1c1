"""Synthetic texts and DataFrames for tests."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu är éb ño".split()
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc row text_hash kept node bucket lines tokens count length offset piece score part digest a.b".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame with extra columns that must not affect results."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def make_edge_case_documents(
    first_id: int, long_text_words: int = 60_000
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null IDs, a shared ID and a duplicate row."""
    texts = [
        None,
        "",
        " \n\t",
        "x",
        generate_text(9_001, long_text_words),
        "y" * 3_000,
        "\N{GRINNING FACE} 漢字 \x00 é",
    ]
    rows = list(enumerate(texts, first_id))
    shared_id = first_id + 10
    duplicate_row_id = first_id + 11
    rows += [
        (None, generate_text(9_002, 40)),
        (None, None),
        (shared_id, generate_text(9_003, 40)),
        (shared_id, generate_text(9_004, 40)),
    ]
    return rows + [(duplicate_row_id, generate_text(9_005, 40))] * 2


def connected_components(
    num_nodes: int, edges: Iterable[Sequence[int]]
) -> list[set[int]]:
    """Return the connected component of each node in an undirected graph."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_by_node: dict[int, set[int]] = {}
    for start in range(num_nodes):
        component, frontier = set(), {start} - component_by_node.keys()
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        component_by_node |= dict.fromkeys(component, component)
    return [component_by_node[node] for node in range(num_nodes)]
