"""Connected components against a plain union."""

import random

from polarix.llm.components import components


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (5, 4), (4, 5), (5, 4)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    place = {n: n for link in links if link[0] != link[1] for n in link}
    for a, b in links:
        if a != b:
            least, other = sorted((place[a], place[b]))
            place = {n: least if c == other else c for n, c in place.items()}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == place and len(found) == len(place)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
