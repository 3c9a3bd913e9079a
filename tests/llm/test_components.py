import random

import pytest

from cardsieve.llm.components import connected_components
from cardsieve.runtime.session import create_local_df
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_matches_reference_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(200)] + [
        (1500, node) for node in range(1000, 1400)
    ]
    edges += [tuple(rng.sample(range(-150, 0), 2)) for _ in range(100)]
    edges_df = create_local_df(
        spark,
        [*edges, *edges[:20], (7000, 7000), (None, 3), (7001, None)],
        "a bigint, b bigint",
    )
    actual = connected_components(edges_df, links_per_task).collect()
    assert sorted(actual) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_returns_no_components_for_empty_edge_list(spark):
    assert connected_components(
        create_local_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
