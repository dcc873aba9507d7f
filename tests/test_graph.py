"""Connected components against a plain union of sets."""

import random

from lodestar.operators.graph import connected_components


def test_components_of_chains_and_random_links(spark):
    dice = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 140)] + [(dice.randrange(300, 420), dice.randrange(300, 420)) for _ in range(70)]
    edges += [(7, 7), (None, 3), (3, None), (101, 100)]
    group = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for a, b in (e for e in edges if None not in e and e[0] != e[1]):
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(group) and dict(found) == group
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
