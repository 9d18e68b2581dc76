"""Move a sharded table to new shard capacities with the fewest bytes on the way."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tacticlens.plans.common import work_folder

#: Blocks an old shard is cut into; whole blocks move, so this sets how even the result is.
BLOCKS = 2048


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> list[dict[int, int]]:
    """For each old shard, the bytes to hand to each other shard: a minimum-cost flow.

    The network leads from the old shards (supply: their size) to the new ones
    (demand: their capacity).  Bytes that stay in the shard of the same number
    cost nothing, all others pass a hub and cost one each.  Successive cheapest
    paths fill it.  The capacities must add up to the sizes.
    """
    old, new = len(sizes), len(capacities)
    source, hub, sink = old + new, old + new + 1, old + new + 2
    room: dict[int, dict[int, int]] = {n: {} for n in range(sink + 1)}
    cost: dict[tuple[int, int], int] = {}

    def edge(a: int, b: int, most: int, price: int) -> None:
        room[a][b], room[b][a] = most, 0
        cost[a, b], cost[b, a] = price, -price

    for i, size in enumerate(sizes):
        edge(source, i, size, 0)
        edge(i, hub, size, 1)
        if i < new:
            edge(i, old + i, size, 0)
    for j, capacity in enumerate(capacities):
        edge(old + j, sink, capacity, 0)
        edge(hub, old + j, capacity, 0)

    while True:
        price, came, queue = {source: 0}, {}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left and price[a] + cost[a, b] < price.get(b, 1 << 60):
                    price[b], came[b] = price[a] + cost[a, b], a
                    queue.append(b)
        if sink not in came:
            break
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount

    wanted = deque([j, room[old + j][hub]] for j in range(new) if room[old + j][hub])
    moves: list[dict[int, int]] = []
    for i in range(old):
        leaving, out = room[hub][i], {}
        while leaving:
            j, open_bytes = wanted[0]
            out[j] = min(leaving, open_bytes)
            leaving -= out[j]
            wanted[0][1] -= out[j]
            if not wanted[0][1]:
                wanted.popleft()
        moves.append(out)
    return moves


@dataclass
class Resharding:
    """The new shard of every block, and the shards whose content changes."""

    rows: DataFrame
    blocks: DataFrame
    affected: list[int]


def reshard(table: DataFrame, key: str, size: Column, old_shard: Column, shards: int, blocks: int = BLOCKS) -> Resharding:
    """Spread ``table`` over ``shards`` shards of equal capacity in bytes.

    ``old_shard`` gives each row's present shard (0 and up; null counts as 0)
    and ``size`` its bytes.  Old shards are cut into blocks by a hash of
    ``key``; only the blocks' sizes reach the driver, whose number is bounded
    whatever the table holds.  ``rows`` is the table with old_shard, block and
    shard added; ``blocks`` has (old_shard, block, shard, first_slot), where
    first_slot counts the shard's rows in earlier blocks.  Rows that share a
    key stay together.
    """
    spark = table.sparkSession
    placed = table.withColumns({"old_shard": F.coalesce(old_shard, F.lit(0)).cast("int"),
                                "block": F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")})
    found = [tuple(r) for r in placed.groupBy("old_shard", "block").agg(F.sum(size), F.count("*")).collect()]
    old = max([r[0] for r in found], default=0) + 1
    sizes = [0] * old
    for shard, _, held, _ in found:
        sizes[shard] += held
    total = sum(sizes)
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    home: dict[tuple[int, int], int] = {}
    for shard, moves in enumerate(cheapest_transfers(sizes, capacities)):
        left = sorted((r for r in found if r[0] == shard), key=lambda r: (-r[2], r[1]))
        stay = shard if shard < shards else next(iter(moves), 0)
        for target, amount in moves.items():
            if target == stay:
                continue
            kept = []
            for r in left:  # the largest blocks that still fit
                if r[2] <= amount:
                    home[r[0], r[1]] = target
                    amount -= r[2]
                else:
                    kept.append(r)
            left = kept
        home.update({(r[0], r[1]): stay for r in left})
    slots, rows = [0] * shards, []
    for shard, block, _, count in sorted(found):
        target = home[shard, block]
        rows.append((shard, block, target, slots[target]))
        slots[target] += count
    affected = sorted({s for a, _, b, _ in rows if a != b for s in (a, b) if s < shards})
    plan = spark.createDataFrame(rows, "old_shard int, block int, shard int, first_slot long")
    joined = placed.join(F.broadcast(plan.drop("first_slot")), ["old_shard", "block"])
    return Resharding(joined, plan, affected)


def rewrite_affected(plan: Resharding) -> DataFrame:
    """Write the shards that gain or lose blocks as new files; read the others where they are.

    Each task writes its rows straight to their shards' folders, so the texts
    are not shuffled.
    """
    spark = plan.rows.sparkSession
    path = work_folder(spark, "shards")
    changed = F.col("shard").isin(plan.affected)
    plan.rows.where(changed).write.partitionBy("shard").parquet(path)
    return spark.read.schema(plan.rows.schema).parquet(path).unionByName(plan.rows.where(~changed))


def rebalanced_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Rebalance documents that are stored by source, and list where each one now lies.

    A document's size is its UTF-8 bytes plus one (null text: one).  Documents
    of one source share an old shard, so a dominant source overfills its own.
    Returns doc_id, size, text_crc32, shard and slot (the document's place in
    its shard, without gaps).  Null sources share shard 0; repeated rows get a
    slot each; other columns are carried in the files only.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    old_shard = F.when(F.col("source").isNotNull(), F.pmod(F.xxhash64("source"), F.lit(shards)))
    plan = reshard(docs.select("doc_id", "text", "source"), "doc_id", size, old_shard, shards)
    stored = rewrite_affected(plan)
    listed = stored.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                           "old_shard", "block", "shard")
    place = F.row_number().over(W.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return (listed.withColumn("place", place)
            .join(F.broadcast(plan.blocks.drop("shard")), ["old_shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).cast("long").alias("slot")))
