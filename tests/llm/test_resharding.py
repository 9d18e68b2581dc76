import random
import zlib

from tacticlens.llm.resharding import cheapest_transfers, rebalanced_documents
from tests.llm.samples import odd_documents


def test_fewest_bytes_move():
    rng = random.Random(1)
    for _ in range(30):
        sizes = [rng.randrange(100) for _ in range(rng.randrange(1, 7))]
        new = rng.randrange(1, 7)
        total = sum(sizes)
        capacities = [total * (j + 1) // new - total * j // new for j in range(new)]
        moves = cheapest_transfers(sizes, capacities)
        moved = sum(v for i, out in enumerate(moves) for j, v in out.items() if i != j)
        assert moved == sum(max(0, s - (capacities[i] if i < new else 0)) for i, s in enumerate(sizes))
        held = [s for s in sizes] + [0] * new
        for i, out in enumerate(moves):
            for j, v in out.items():
                held[i] -= v
                held[j] += v
        assert held[:new] == capacities and not any(held[new:])


def test_even_shards_with_gapless_slots(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50), "big" if i % 3 else f"s{i % 9}") for i in range(6000)],
                                 "doc_id long, text string, source string")
    rows = rebalanced_documents(docs, 8).collect()
    assert len(rows) == 6000 and all(r.size == r.doc_id % 50 + 1 for r in rows)
    held = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(held) < 1.02 * min(held)
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    sums = lambda rows, of: sorted(map(of, rows))
    assert sums(rebalanced_documents(docs).collect(), lambda r: (r["size"], r.text_crc32)) == sums(
        docs.collect(), lambda r: (len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())))
    assert rebalanced_documents(odd_documents(spark, empty=True)).count() == 0
