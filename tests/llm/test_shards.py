import random
from collections import defaultdict

from loadcurve.llm import shards


def test_moves_even_out_the_bytes_and_touch_few_slots():
    rng = random.Random(1)
    sizes = {slot: int(1000 * rng.paretovariate(2)) for slot in range(512)}
    placed = shards.first_map(8, 512)
    edited = shards.rebalanced(placed, sizes, 8)
    loads = [sum(size for slot, size in sizes.items() if edited[slot] == shard) for shard in range(8)]
    assert max(loads) - min(loads) <= min(sizes.values())
    assert sum(a != b for a, b in zip(placed, edited)) < 100


def test_a_new_shard_takes_slots_and_a_closed_one_gives_them_up():
    sizes = dict.fromkeys(range(64), 10)
    placed = shards.first_map(4, 64)
    grown = shards.rebalanced(placed, sizes, 5)
    assert {new for old, new in zip(placed, grown) if old != new} == {4}
    assert set(shards.rebalanced(placed, sizes, 3)) == {0, 1, 2}
    assert shards.rebalanced(placed, {}, 4) == placed


def test_places_are_gapless_and_versions_stay(spark, workdir):
    records = [(i if i % 7 else None, i) for i in range(500)] + [(1, 1)] * 20
    table = spark.createDataFrame(records, "doc_id long, size long").withColumn(
        "virtual_slot", shards.slot_of("doc_id", slots=32))
    for version, placed in enumerate([shards.first_map(3, 32), shards.first_map(2, 32)]):
        shards.store_map(spark, placed, workdir, version)
    result = shards.place(table, shards.read_map(spark, workdir, 0), ["doc_id"]).collect()
    slots = defaultdict(list)
    for row in result:
        slots[row.shard].append(row.slot)
    assert len(result) == len(records) and set(slots) == {0, 1, 2}
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert shards.place(table.limit(0), shards.read_map(spark, workdir, 1), ["doc_id"]).count() == 0
