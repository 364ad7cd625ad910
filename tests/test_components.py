import random

from dealscan.operators.components import components, merged_components


def brute_force(links):
    """Each node's smallest reachable node, by repeated minima over all links."""
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_and_later_links(spark):
    chance = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    early = chain + [(200, i) for i in range(201, 260)] + [(chance.randrange(90), chance.randrange(90)) for _ in range(40)]
    late = [(140, 259), (140, 259), (1, 300), (301, 302), (105, 120)]
    labels = components(spark.createDataFrame(early, "a long, b long"))
    assert dict(map(tuple, labels.collect())) == brute_force(early)
    rows = merged_components(labels, spark.createDataFrame(late, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert dict(map(tuple, rows)) == brute_force(early + late)
    none = spark.createDataFrame([], "a long, b long")
    assert components(none).count() == 0
    assert merged_components(labels, none).count() == labels.count()
