import itertools
import random

from cohortwise.llm.components import connected_components
from cohortwise.llm.steps import CheckpointManager
from cohortwise.runtime import create_local_df
from tests.llm import brute_force
from tests.support import assert_rows


def test_component_root_is_min_node_for_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(200), 200)),
        *((999, node) for node in range(500, 900)),
    ]
    edges += [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)
    ] * 2 + [(-1, -1)]
    roots = brute_force.components(range(-1, 1_000), edges)
    with CheckpointManager(spark) as checkpoints:
        components_df = connected_components(
            checkpoints, create_local_df(spark, edges, "a bigint, b bigint")
        )
        assert_rows(
            components_df,
            [(node, root) for node, (_, root) in roots.items() if node != root],
        )
