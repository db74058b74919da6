"""Connected components, against a small search by hand."""

import random

from tableworks.operators.components import connected_components, star_links


def test_long_chain_hub_and_random_links(spark):
    rng = random.Random(1)
    links = [(n, n + 1) for n in range(100, 160)] + [(500, n) for n in range(501, 560)] + [(7, 7)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {x: x for pair in links if pair[0] != pair[1] for x in pair}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert found == want


def test_nothing_to_link(spark):
    members = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, None)], "id long, grp long")
    assert connected_components(star_links(members, "id", "grp")).collect() == []
