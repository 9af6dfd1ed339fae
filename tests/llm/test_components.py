import random
from pathlib import Path

import pytest

from eventsluice.llm.components import connected_components
from eventsluice.llm.corpus import Workspace


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_finds_chain_star_and_pair_components_regardless_of_task_count(
    spark, links_per_task
):
    groups = [
        range(0, 400),
        range(400, 700),
        *(range(start, start + 2) for start in range(700, 800, 2)),
    ]
    edges = (
        [(a, a + 1) for a in groups[0][:-1]]
        + [(a, 699) for a in groups[1][:-1]]
        + [tuple(g) for g in groups[2:]]
    )
    random.Random(0).shuffle(edges)
    with Workspace(spark) as workspace:
        edges_df = workspace.keep(
            spark.createDataFrame(edges + edges[:9], "item bigint, other bigint")
        )
        components = {}
        for item, component in connected_components(
            edges_df, workspace, links_per_task
        ).collect():
            components.setdefault(component, []).append(item)
    assert sorted(map(sorted, components.values())) == [list(group) for group in groups]
    assert all(component in items for component, items in components.items())


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        assert workspace.keep(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
