"""Shards of equal bytes."""

import random
import zlib
from collections import defaultdict

from kartflow.llm.sharding import schedule, shard_documents


def test_largest_first_to_the_least_loaded():
    assert schedule([(2, 1), (7, 1), (3, 1), (6, 1), (5, 1)], 2) == {7: [1, 0], 6: [0, 1], 5: [0, 1], 3: [1, 0], 2: [1, 0]}


def test_many_groups_of_one_size_go_where_each_alone_would():
    rnd = random.Random(1)
    for _ in range(300):
        shards = rnd.randrange(1, 7)
        sizes = [(size, rnd.choice([1, 2, rnd.randrange(1, 60)])) for size in rnd.sample(range(1, 50), rnd.randrange(8))]
        loads, wanted = [0] * shards, {size: [0] * shards for size, _ in sizes}
        for size, groups in sorted(sizes, reverse=True):
            for _ in range(groups):
                shard = loads.index(min(loads))
                loads[shard] += size
                wanted[size][shard] += 1
        assert schedule(sizes, shards) == wanted


def test_shards(spark):
    rows = [(i, "x" * (i * 37 % 101) + str(i % 300)) for i in range(900)] + [(1000 + i, "hot") for i in range(400)] + [(901, None), (902, ""), (None, "Zoë"), (5, "x")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, shard int")
    placed = shard_documents(docs, 4).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in placed) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, loads, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        groups[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}
    assert max(loads.values()) - min(loads.values()) < 300
    assert all(len(shards) == 1 for shards in groups.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
