import random
from collections import defaultdict

from tests.shop import make_df
from tillwise.llm.components import EDGES_SCHEMA, connected_components


def test_merges_chain_star_and_random_components_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(600)]
    star = [(node, -1) for node in range(1000, 1500)]
    random_graph = [
        (node, rng.randrange(2000, node))
        for node in range(2001, 2300)
        for _ in range(2)
    ]
    edges = [*chain, *star, *random_graph, (2**63 - 1, -(2**63)), (5000, 5000)]
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, EDGES_SCHEMA), links_per_task=100
    ).collect():
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    assert sorted(map(sorted, members.values())) == [
        [-(2**63), 2**63 - 1],
        [-1, *range(1000, 1500)],
        [*range(601)],
        [*range(2000, 2300)],
        [5000],
    ]
