"""Near-duplicate vectors by tiled comparison along their principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.components import components
from tacticlens.llm.staging import staged

#: About how many vectors a tile holds, and how many are compared at once inside a pair of tiles.
TILE, BLOCK = 16_384, 1_024
#: From a cell to itself and to half of its neighbours; the other half is seen from there.
STEPS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
#: Each step of a comparison adds as many axes as the steps before it together.
FIRST_AXES = 16


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Every row's vector scaled to length 1, as bytes of doubles; null without a direction or an id."""
    def unit(key: int | None, value: pa.Scalar) -> bytes | None:
        if key is None or not value.is_valid or value.values.null_count:
            return None
        vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        top = np.abs(vector).max(initial=0.0)
        if not np.isfinite(top) or top == 0:
            return None
        vector = vector / top
        return (vector / np.linalg.norm(vector)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit(key, value) for key, value in zip(batch.column(0).to_pylist(), batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])

    return vectors.select(F.col(id_column).cast("long"), vector_column).mapInArrow(run, "id long, unit binary")


def _matrix(units: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    rows = np.zeros((len(units), width))
    for i, unit in enumerate(units.to_pylist()):
        rows[i, :len(unit) // 8] = np.frombuffer(unit)
    return rows


def principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """The axes along which all vectors vary, widest first, as columns.

    Every task adds up its vectors' products, and Spark adds up the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = units.select("unit").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(width * width)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def close_pairs(one: np.ndarray, other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``one`` and of ``other`` (unit vectors, widest axes first) whose product reaches ``least``.

    Products grow by a few axes at a time.  The rest of a product is at most
    the product of the rests' lengths; rows and columns that cannot reach
    ``least`` with anything any more leave the comparison.
    """
    rows, columns = np.arange(len(one)), np.arange(len(other))
    total, done, step = np.zeros((len(one), len(other))), 0, FIRST_AXES
    while done < one.shape[1] and total.size:
        end = min(done + step, one.shape[1])
        total = total + one[rows, done:end] @ other[columns, done:end].T
        rest = np.linalg.norm(one[rows, end:], axis=1)[:, None] * np.linalg.norm(other[columns, end:], axis=1)
        possible = total + rest >= least - 1e-9
        keep, stay = possible.any(axis=1), possible.any(axis=0)
        rows, columns, total = rows[keep], columns[stay], total[keep][:, stay]
        done, step = end, end
    i, j = np.nonzero(total >= least - 1e-9)
    return rows[i], columns[j]


def _join(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked places the smallest label among them; ``labels`` point at roots."""
    while True:
        a, b = labels[one], labels[other]
        differ = a != b
        if not differ.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _dealt(turned: DataFrame) -> DataFrame:
    """Deal every vector to the pairs of tiles that it must be compared in.

    Vectors lie in the cells of a grid (x, y) no narrower than a link is long,
    so links only join vectors of one cell or of neighbours.  A cell's vectors
    are spread over tiles by hash.  The cells' sizes, a few dozen rows, tell
    each vector how many tiles it meets.
    """
    cells = turned.groupBy("x", "y").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    steps = F.explode(F.array(*(F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a, b in STEPS)))
    pairs = (cells.select("x", "y", "tiles", steps.alias("step")).select("*", (F.col("x") + F.col("step.dx")).alias("to_x"), (F.col("y") + F.col("step.dy")).alias("to_y"))
             .join(cells.select(F.col("x").alias("to_x"), F.col("y").alias("to_y"), F.col("tiles").alias("to_tiles")), ["to_x", "to_y"])
             .withColumn("inside", (F.col("step.dx") == 0) & (F.col("step.dy") == 0)))
    pairs = F.broadcast(staged(pairs.drop("step"), "cells"))
    tile = lambda tiles: F.pmod(F.xxhash64("id"), F.col(tiles)).cast("int")
    upto = lambda first, last: F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")))
    none = F.lit(0)
    key = ["x", "y", "to_x", "to_y", "tile", "to_tile"]
    one = (turned.join(pairs, ["x", "y"]).withColumn("tile", tile("tiles"))
           .withColumn("to_tile", upto(F.when(F.col("inside"), F.col("tile")).otherwise(none), F.col("to_tiles") - 1)).withColumn("side", F.lit(0)))
    other = (turned.withColumnsRenamed({"x": "to_x", "y": "to_y"}).join(pairs, ["to_x", "to_y"]).withColumn("to_tile", tile("to_tiles"))
             .withColumn("tile", upto(none, F.when(F.col("inside"), F.col("to_tile") - 1).otherwise(F.col("tiles") - 1))).withColumn("side", F.lit(1)))
    columns = [*key, "inside", "side", "id", "copies", "turned"]
    return one.select(columns).unionByName(other.select(columns))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           least: float = 0.95) -> DataFrame:
    """Group vectors linked by a cosine of ``least`` or more.

    All vectors are turned to their principal axes and cut into tiles by the
    first two.  Pairs of tiles too far apart for any link are never formed; each
    other pair is one task's work, done block by block with early stopping.
    Every link counts, but a task returns only each vector's number of links
    and one tie to the rest of its group, so a group of many copies costs no
    more rows than its members.  Equal vectors are compared once.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether that is the vector itself).
    Vectors that are null, empty or zero, or hold null or non-finite parts,
    link with nothing and are kept, as are rows without an id.  Vectors of
    different length are compared as if the shorter ended in zeros.  Every row
    is returned once; rows that share an id are one vector with the links of
    all.  Other columns are ignored.
    """
    units = staged(unit_vectors(vectors, id_column, vector_column), "vectors")
    classes = staged(units.where("unit is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    width = int(classes.agg(F.coalesce(F.max(F.octet_length("unit")), F.lit(8)) / 8).first()[0])
    axes = principal_axes(units.where("unit is not null"), width)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-5

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0), width) @ axes
            x, y = (np.floor(rows[:, i] / reach).astype(np.int32) if i < width else np.zeros(len(rows), np.int32) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(x), pa.array(y), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["id", "copies", "x", "y", "turned"])

    turned = staged(classes.select("unit", "id", "copies").mapInArrow(turn, "id long, copies long, x int, y int, turned binary"), "turned")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("side", "ascending"), ("id", "ascending")])
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        rows = np.frombuffer(b"".join(group["turned"].to_pylist())).reshape(len(ids), width)
        middle = int((group["side"].to_numpy() == 0).sum())
        alone = group["inside"][0].as_py() and group["tile"][0].as_py() == group["to_tile"][0].as_py()
        first, second = range(0, middle, BLOCK), range(0 if alone else middle, middle if alone else len(ids), BLOCK)
        end = middle if alone else len(ids)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a in first:
            for b in second:
                if alone and b < a:
                    continue
                one, other = close_pairs(rows[a:min(a + BLOCK, middle)], rows[b:min(b + BLOCK, end)], least)
                one, other = one + a, other + b
                exact = np.concatenate([np.einsum("ij,ij->i", rows[one[k:k + 65_536]], rows[other[k:k + 65_536]])
                                        for k in range(0, len(one), 65_536)] or [np.zeros(0)]) >= least
                new = exact & (one < other) if a == b else exact
                one, other = one[new], other[new]
                np.add.at(links, one, copies[other])
                np.add.at(links, other, copies[one])
                _join(labels, one, other)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "tie": ids[labels[linked]], "links": links[linked]})

    found = staged(_dealt(turned).groupBy("x", "y", "to_x", "to_y", "tile", "to_tile").applyInArrow(compare, "id long, tie long, links long"), "links")
    groups = components(found, "id", "tie")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("unit", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (units.join(named, "unit", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
