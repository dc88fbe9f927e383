import random
from itertools import pairwise

import pytest

from starmart.llm import groups
from tests.llm.corpus import normalize_components, brute_force_components
from tests.shop import create_dataframe


@pytest.mark.parametrize("max_remainder", [40, 1000])
def test_finds_components_of_path_star_and_random_graphs(
    spark, monkeypatch, max_remainder
):
    monkeypatch.setattr(groups, "MAX_REMAINDER", max_remainder)
    rng = random.Random(1)
    edges = [*pairwise(range(200)), *((999, leaf) for leaf in range(200, 300))]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(130)] * 2
    undirected = {*edges, *(edge[::-1] for edge in edges)}
    expected = brute_force_components(
        {a for a, _ in undirected}, lambda a, b: (a, b) in undirected
    )
    assert (
        normalize_components(
            groups.find_connected_groups(
                create_dataframe(spark, "a long; b long", edges)
            )
        )
        == expected
    )
