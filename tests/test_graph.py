import random

import pytest

from tests.shop import make_df, collect_sorted_rows
from tillwise.operators import graph


def links() -> dict[int, int]:
    """Build edges covering a long path into a cycle, a long cycle, a 2-cycle, a sink and a random subgraph."""
    rng = random.Random(2)
    successors = {node: node + 1 for node in range(1, 40)} | {40: 36}
    successors |= {100 + i: 100 + (i + 7) % 23 for i in range(23)}
    successors |= {200: 201, 201: 200, 300: 302, 301: 302, 302: 303}
    return successors | {
        node: rng.choice([other for other in range(400, 440) if other != node])
        for node in range(400, 440)
    }


LINKS = links()


@pytest.fixture(scope="module")
def pairs(spark):
    return make_df(spark, LINKS.items(), "article_id long, companion_id long")


def walk(start: int) -> list[int]:
    path = [start]
    while path[-1] in LINKS and LINKS[path[-1]] not in path:
        path.append(LINKS[path[-1]])
    return path


def test_chains_stop_before_revisiting_an_article(pairs):
    expected = [
        (start, hop, node)
        for start in LINKS
        for hop, node in enumerate(walk(start))
        if hop
    ]
    assert collect_sorted_rows(graph.build_companion_chains(pairs)) == sorted(expected)


def test_groups_span_paths_of_any_length(spark, pairs):
    reachable = {
        node: set(walk(node)) for node in sorted({*LINKS, *LINKS.values(), 999})
    }
    groups = {
        node: [other for other in reachable if reachable[node] & reachable[other]]
        for node in reachable
    }
    sales = make_df(
        spark, [(node, 2) for node in reachable], "article_id long, units long"
    )
    expected = [
        (node, min(group), len(group), 2 * len(group)) for node, group in groups.items()
    ]
    assert collect_sorted_rows(graph.build_companion_groups(pairs, sales)) == expected
