import random

import pytest

from airtally.llm.components import connected_components
from airtally.llm.session import scratch_tables
from tests.llm.support import find_connected_components


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_matches_reference_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (250, 250),
        (0, 1),
        (0, 1),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]

    with scratch_tables(spark) as store:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store, links_per_task
        ).collect()

    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(400, edges))
        if node != min(component)
    ]
    assert sorted(map(tuple, actual)) == expected
