"""Merkle manifests: one digest stands for a whole dataset, and a short proof ties each row to it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.staging import staged
from tacticlens.operators.numbering import numbered
from tacticlens.plans.common import work_folder

#: Neighbouring nodes that share a parent.
FAN = 8
#: The tree over the groups' trees.
TOP = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


class Manifest(NamedTuple):
    """``leaves``: one row per dataset row.  ``nodes``: parent-linked nodes of all trees.  ``root``: the dataset's digest, or None."""

    leaves: DataFrame
    nodes: DataFrame
    groups: int
    root: str | None


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values in order, each led by its length in bytes, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _name(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), place)


def _parent(level: int, n: Column, last: Column) -> Column:
    """Where the node at ``place`` on ``level`` hangs: under the next level, or under ``last`` if it is its tree's only one there."""
    return F.when(n > 1, F.struct(_name(F.col("tree"), level + 1, F.expr(f"place div {FAN}")).alias("node"),
                                  (F.col("place") % FAN).cast("int").alias("place"))).otherwise(last)


def _top(groups: int) -> Column:
    """The parent of a group's root, if there are several groups."""
    if groups < 2:
        return F.lit(None).cast("struct<node: string, place: int>")
    return F.struct(_name(F.lit(TOP), 1, F.expr(f"tree div {FAN}")).alias("node"), (F.col("tree") % FAN).cast("int").alias("place"))


def _levels(bottom: DataFrame, last: Column) -> list[DataFrame]:
    """Build the nodes over ``bottom`` (tree, place, digest, n) level by level.

    ``n`` is the number of the tree's nodes on the row's level.  ``last`` is
    the parent of a tree's last node.
    """
    most = bottom.agg(F.max("n")).first()[0] or 0
    found, level = [], 0
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        runs = (bottom.where("n > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("place"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"),
                     F.ceil(F.max("n") / FAN).alias("n")))
        bottom = staged(runs.withColumns({"digest": F.sha2(F.array_join("children", ""), 256), "parent": _parent(level, F.col("n"), last),
                                          "node": _name(F.col("tree"), level, F.col("place"))}), "nodes")
        found.append(bottom)
    return found


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id",
                   group: str = "lang", found: dict[str, str] | None = None) -> Manifest:
    """Hash every row, and the rows of each ``group`` in the order of ``key`` into a tree; a last tree joins the groups' roots.

    While a tree has several nodes, each eight neighbours (the last ones may be
    fewer) get a parent: the digest of their digests.  Groups are ordered by
    value, null first.

    ``found`` names, for some of the ``columns``, those that hold the values as
    found at an audit; ``verify`` then tells which rows still belong to the root.

    Repeated rows are leaves each; equal keys are ordered by digest, null keys
    come first.  An empty table has no nodes and no root.  Other columns are
    ignored.
    """
    found = found or {}
    spark = docs.sparkSession
    digests = staged(docs.select(F.col(key).alias("key"), F.col(group).cast("string").alias("group"),
                                 row_digest([F.col(c) for c in columns]).alias("digest"),
                                 row_digest([F.col(found.get(c, c)) for c in columns]).alias("found")), "digests")
    places = numbered(digests, work_folder(spark, "leaves"), ["group"], [F.col("key").asc_nulls_first(), F.col("digest").asc()], "place")
    trees = numbered(digests.groupBy("group").agg(F.count("*").alias("n")), work_folder(spark, "trees"), [],
                     [F.col("group").asc_nulls_first()], "tree").withColumnRenamed("group", "of")
    leaves = staged(places.join(trees, F.col("group").eqNullSafe(F.col("of"))).drop("of"), "leaves")

    groups = trees.count()
    inner = _levels(leaves.select("tree", "place", "digest", "n"), _top(groups))
    single = leaves.where("n = 1").select("tree", "digest")
    roots = single
    for level in inner:
        roots = roots.unionByName(level.where("n = 1").select("tree", "digest"))
    roots = staged(roots, "roots")
    outer = _levels(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                 F.lit(groups).cast("long").alias("n")), _top(1))
    last = (outer[-1] if outer else roots).select("digest").first()
    nodes = None
    for level in inner + outer:
        level = level.select("node", "parent", "children")
        nodes = level if nodes is None else nodes.unionByName(level)
    if nodes is None:
        nodes = spark.createDataFrame([], "node string, parent struct<node: string, place: int>, children array<string>")
    return Manifest(leaves.join(roots.withColumnRenamed("digest", "subroot"), "tree"), nodes, groups, last and last[0])


#: From every run of leaves up to the root.  The leaves of a run share all siblings above it, so they climb together.
CLIMB = f"""
WITH RECURSIVE climb(run, folded, above, parent) AS (
    SELECT run, folded, '', parent FROM {{starts}}
    UNION ALL
    SELECT run, transform(folded, f -> sha2(concat(before, f, after), 256)), concat(above, before, after), next
    FROM (SELECT c.run, c.folded, c.above, n.parent AS next,
                 array_join(slice(n.children, 1, c.parent.place), '') AS before,
                 array_join(slice(n.children, c.parent.place + 2, {FAN}), '') AS after
          FROM climb c JOIN {{nodes}} n ON c.parent.node = n.node)
)
SELECT run, folded, above FROM climb WHERE parent IS NULL
"""


def verify(manifest: Manifest) -> DataFrame:
    """Fold each leaf, as found, with its siblings up to a root, and compare that root with the manifest's.

    Returns key, leaf, subroot (the root of its group), root, proof_sha256 (the
    digest of all siblings on the way, from the leaf up), folded_root and
    verified.
    """
    spark = manifest.leaves.sparkSession
    members = F.array_sort(F.collect_list(F.struct("place", "key", "digest", "found")))
    runs = (manifest.leaves.groupBy("tree", F.expr(f"place div {FAN}").alias("place"))
            .agg(members.alias("members"), F.max("n").alias("n"), F.max("subroot").alias("subroot")))
    before = "array_join(slice(members.digest, 1, i), '')"
    after = f"array_join(slice(members.digest, i + 2, {FAN}), '')"
    starts = staged(runs.select(
        _name(F.col("tree"), 1, F.col("place")).alias("run"), "members", "subroot",
        # A group's only leaf is its root already.
        F.expr(f"transform(members, (m, i) -> if(n = 1, m.found, sha2(concat({before}, m.found, {after}), 256)))").alias("folded"),
        _parent(1, F.ceil(F.col("n") / FAN), _top(manifest.groups)).alias("parent")), "runs")
    limit = spark.conf.get(_ROW_LIMIT)
    try:
        spark.conf.set(_ROW_LIMIT, -1)  # the paths grow with the dataset
        climbed = staged(spark.sql(CLIMB, starts=starts, nodes=manifest.nodes), "climbed")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    return (starts.drop("folded", "parent").join(climbed, "run")
            .select("subroot", "above", F.inline(F.expr(
                f"transform(members, (m, i) -> struct(m.key, m.digest AS leaf, concat({before}, {after}) AS beside, folded[i] AS folded_root))")))
            .select("key", "leaf", "subroot", F.lit(manifest.root).alias("root"),
                    F.sha2(F.concat("beside", "above"), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.lit(manifest.root)).alias("verified")))
