import random

from kartflow.llm.components import connected_components


def test_smallest_reachable_id(spark):
    rnd = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(7, 7)]
    rnd.shuffle(links)
    least = {i: i for link in links for i in link}
    for _ in range(200):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    alone = set(least) - {i for a, b in links if a != b for i in (a, b)}
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: c for i, c in least.items() if i not in alone}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
