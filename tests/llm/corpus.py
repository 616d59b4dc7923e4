"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.shop import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "row row_key fingerprint component place line words size end start stream weight shard slot curve_index kept "
    "group score toxic block tokens parts owner repository removed count dotted.name"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnopqrstuüvw", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long text, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_row = row(9004, random_text(rng, 40))
    return [
        row(9000, None),
        row(9001, ""),
        row(9002, " \t\n\r\n"),
        row(9003, "\n".join(random_text(rng, 1500) for _ in range(20))),
        duplicate_row,
        duplicate_row,
        row(9005, random_text(rng, 30)),
        row(9005, random_text(rng, 31)),
        row(None, random_text(rng, 32)),
        row(9006, random_text(rng, 33), source=None, lang=None),
        row(-9007, "\U0001f9e5   Ärger \x00 İ " + random_text(rng, 20)),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that every operator must tolerate."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit("a"), lit(1))
    }
    return make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns).coalesce(3)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    nodes = sorted(set(nodes))
    components = {}
    for start in nodes:
        frontier = [] if start in components else [start]
        components.setdefault(start, start)
        while frontier:
            current = frontier.pop()
            neighbors = [
                node
                for node in nodes
                if node not in components and has_edge(current, node)
            ]
            components |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return components


def null_last(value) -> tuple:
    return value is None, value
