"""Near-duplicate documents by SetSketch registers of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.components import components
from tacticlens.llm.id_bitmaps import with_possible
from tacticlens.llm.set_sketches import likely_jaccard, registers
from tacticlens.llm.staging import staged
from tacticlens.llm.words import mix, shingles, slices

REGISTERS = 160
BAND = 5
#: How far the estimate of a pair may fall short of the threshold before the
#: pair is dropped unverified: five standard deviations of the estimate.
SLACK = 0.14
#: Documents compared with as many others in one task at the crowded buckets.
BLOCK = 1000
#: At most this many buckets can hold more than one part in so many of all rows.
HOT = 10_000


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for start, end, texts in slices(batch.column(1)):
            begin, stop, firsts = texts.words()
            yield (batch.column(0).slice(start, end - start),
                   shingles(texts.hashes(begin, stop, lower=True), firsts, words))


def _items(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), REGISTERS)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its number of distinct shingles, a 128-bit print of the set, and the registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, words):
            prints = np.array([[mix(s, 11).sum(dtype=np.uint64), mix(s, 12).sum(dtype=np.uint64)] for s in sets])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.ascontiguousarray(prints[:, 0]).view(np.int64)),
                 pa.array(np.ascontiguousarray(prints[:, 1]).view(np.int64)),
                 pa.array([r.tobytes() for r in registers(sets, REGISTERS)], pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print_a long, print_b long, registers binary")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the full set of its distinct shingles, as sorted hashes, and the set's print."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches, words):
            prints = np.array([mix(s, 11).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints), _items(sets)], ["doc_id", "print_a", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print_a long, items array<long>")


def _as_set(items: pa.Scalar) -> np.ndarray:
    return items.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    small, large = (one, other) if len(one) < len(other) else (other, one)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return int((large[at] == small).sum())


def _confirmed(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    both = _common(one, other)
    return 100 * both >= percent * (len(one) + len(other) - both)


def _with_bucket_facts(rows: DataFrame, facts: DataFrame, size: str) -> DataFrame:
    """Join ``facts`` (one row per bucket, its number of rows in ``size``) to ``rows`` without gathering a crowded bucket.

    Buckets with more than a HOT-th of all rows are fewer than HOT, so their
    facts are sent to all tasks; only the others are joined by a shuffle.
    """
    limit = (facts.agg(F.sum(size)).first()[0] or 0) / HOT
    hot = F.broadcast(facts.where(F.col(size) > limit))
    others = rows.join(hot.select("bucket"), "bucket", "left_anti").join(facts.where(F.col(size) <= limit), "bucket")
    return rows.join(hot, "bucket").unionByName(others)


def _verified_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers make the threshold likely and whose full sets meet it."""
    side = lambda name: profiles.select(F.struct("doc_id", "print_a").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("registers", "items")))
    rows = (pairs.join(side("one"), "one").join(side("other"), "other")
            .select("one.doc_id", F.col("other.doc_id").alias("other_id"), "one_registers", "other_registers", "one_items", "other_items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column(4), batch.column(5)
            sizes = [np.array([len(x) for x in column], float) for column in (one, other)]
            likely = likely_jaccard(_register_rows(batch.column(2)), _register_rows(batch.column(3)), *sizes)
            keep = [int(i) for i in np.flatnonzero(likely >= percent / 100 - SLACK)
                    if _confirmed(_as_set(one[int(i)]), _as_set(other[int(i)]), percent)]
            yield pa.RecordBatch.from_arrays([c.take(pa.array(keep, pa.int64())) for c in batch.columns[:2]], ["one", "other"])

    return rows.mapInArrow(run, "one long, other long")


def _links_across(members: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one bucket that the links so far leave apart.

    ``members`` has (bucket, doc_id, print_a, component).  In each bucket the largest
    component needs no look inside itself; every document outside it is
    compared with the whole bucket, in blocks of bounded size, and at most one
    link to each other component is returned for it in a block.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = staged(sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                         F.sum("n").alias("total"), (F.sum("n") - F.max("n")).alias("outside"))
             .where("outside > 0")
             .select("bucket", "largest", "total", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks"),
                     F.ceil(F.col("outside") / BLOCK).cast("int").alias("outer_blocks")), "crowded")
    placed = _with_bucket_facts(members, split, "total")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = placed.select("bucket", "doc_id", "print_a", "component", F.lit(False).alias("outer"), place("blocks").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer_block"))
    outer = placed.where("component != largest").select(
        "bucket", "doc_id", "print_a", "component", F.lit(True).alias("outer"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), place("outer_blocks").alias("outer_block"))
    rows = every.unionByName(outer).join(profiles, ["doc_id", "print_a"])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, parts = (table[c].to_numpy() for c in ("doc_id", "component"))
        is_outer = table["outer"].to_numpy()
        marks = _register_rows(table["registers"])
        items = table["items"]
        sets = [_as_set(x) for x in items]
        sizes = np.array([len(s) for s in sets], float)
        inner = np.flatnonzero(~is_outer)
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(is_outer):
            near = inner[parts[inner] != parts[i]]
            near = near[np.minimum(sizes[near], sizes[i]) * 100 >= percent * np.maximum(sizes[near], sizes[i])]
            near = near[(marks[near] == marks[i]).mean(axis=1) >= percent / 100 - 2 * SLACK]
            if not len(near):
                continue
            likely = likely_jaccard(np.broadcast_to(marks[i], (len(near), REGISTERS)), marks[near],
                                    np.full(len(near), sizes[i]), sizes[near])
            linked: set[int] = set()
            for k in near[likely >= percent / 100 - SLACK]:
                if parts[k] not in linked and _confirmed(sets[i], sets[k], percent):
                    linked.add(parts[k])
                    found.append((ids[i], ids[k]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"one": pairs[:, 0], "other": pairs[:, 1]})

    return rows.groupBy("bucket", "block", "outer_block").applyInArrow(run, "one long, other long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Words are runs without blanks, A-Z lower-cased; a document's set holds its
    distinct runs of ``words`` words, or its whole sequence if that is shorter.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether the document is that one).

    Documents with equal sets are one class from the start.  The class
    representatives' registers are banded into buckets.  Each bucket's members
    are compared with its smallest one; what these links leave apart inside a
    bucket is then compared block by block, so no pair that shares a bucket is
    missed and no bucket is held whole in a task.  Two sets at 80 percent miss
    each other in all 32 bands about 3 times in a million.

    Null, empty and blank texts have no shingles, link with nothing and are
    kept.  Repeated rows are linked; rows that share a doc_id but differ in
    text are one document with the links of all its texts.  A row without doc_id is returned with a null
    component and kept.  Other columns are ignored.
    """
    sketched = staged(sketches(docs, words), "sketches")
    classes = staged(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy("print_a", "print_b")
        .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "classes")
    several = (sketched.where("n_shingles > 0").groupBy("doc_id")
               .agg(F.min("print_a").alias("least"), F.max("print_a").alias("most")).where("least != most").select("doc_id"))
    own = (sketched.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("one"), "print_a", "print_b")
           .join(classes.select("print_a", "print_b", F.col("doc_id").alias("other")), ["print_a", "print_b"]).select("one", "other"))

    width = 2 * BAND
    bands = classes.select("doc_id", "print_a", F.explode(F.expr(
        f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> "
        f"xxhash64(i, substring(registers, i * {width} + 1, {width})))")).alias("bucket"))
    groups = staged(bands.groupBy("bucket").agg(F.min(F.struct("doc_id", "print_a")).alias("centre"), F.count("*").alias("members"))
                    .where("members > 1"), "groups")
    members = staged(_with_bucket_facts(bands, groups, "members"), "buckets")
    involved = staged(members.select("doc_id").distinct(), "involved")
    texts = with_possible(docs.select("doc_id", "text"), involved, "doc_id", "possible").where("possible")
    profiles = staged(
        shingle_sets(texts.join(involved, "doc_id", "left_semi"), words)
        .dropDuplicates(["doc_id", "print_a"]).join(classes.select("doc_id", "print_a", "registers"), ["doc_id", "print_a"]), "profiles")

    node = F.struct("doc_id", "print_a")
    pairs = members.where(node != F.col("centre")).select(F.col("centre").alias("one"), node.alias("other")).distinct()
    links = staged(_verified_pairs(pairs, profiles, percent).unionByName(own), "pairs")
    grouped = components(links, "one", "other")
    crowded = (members.where("members > 2").join(grouped, F.col("doc_id") == F.col("node"), "left")
               .select("bucket", "doc_id", "print_a", F.coalesce("component", "doc_id").alias("component")))
    across = staged(_links_across(crowded, profiles, percent), "pairs")
    merged = components(across.unionByName(grouped.select(F.col("node").alias("one"), F.col("component").alias("other"))),
                        "one", "other")

    named = (classes.join(merged, F.col("doc_id") == F.col("node"), "left")
             .select("print_a", "print_b", F.coalesce("component", "doc_id").alias("component")))
    return (sketched.drop("registers").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
