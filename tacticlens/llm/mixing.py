"""Mix sources to target weights that are set along a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tacticlens.llm.running import running_total
from tacticlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"


def _share_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by weight, none above its capacity.

    What a full child cannot take goes to its siblings by their weights.  With
    children in order of capacity per weight, the tokens per unit of weight
    that use up the budget are the greatest of (budget left) / (weight left).
    """
    siblings = W.partitionBy(*parents) if parents else W.partitionBy(F.lit(0))
    fuller = siblings.orderBy(F.expr("capacity / nullif(weight, 0)").asc_nulls_last(), name).rowsBetween(W.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("capacity").over(fuller), F.lit(0))
    open_weight = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return (nodes.withColumn("_rate", F.when(F.col("weight") > 0, (F.col("budget") - taken) / open_weight))
            .withColumn("budget", F.coalesce(F.least("capacity", F.col("weight") * F.max("_rate").over(siblings)), F.lit(0.0)))
            .drop("_rate"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], total: float, max_epochs: int) -> DataFrame:
    """Tokens to take from each leaf of the tree: adds ``budget`` to (levels..., held).

    ``weights`` maps a path such as "web/en" to its weight among its siblings;
    paths without an entry weigh 1.  A leaf can give ``max_epochs`` times what
    it holds and an inner node what its leaves can, so a shortage is made up by
    siblings first, and reaches the ancestors' siblings only once a whole
    subtree is used up.
    """
    given = F.create_map(*(F.lit(x) for path, weight in weights.items() for x in (path, float(weight)))) if weights else None
    above = None
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[:depth - 1]
        weight = F.coalesce(given[F.concat_ws("/", *path)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = (leaves.groupBy(*path).agg((F.sum("held") * max_epochs).cast("double").alias("capacity"))
                 .withColumn("weight", weight))
        nodes = nodes.join(above, parents) if parents else nodes.withColumn("budget", F.lit(float(total)))
        above = _share_out(nodes, parents, path[-1]).select(*path, "budget")
    return leaves.join(above, levels)


def mix_to_weights(docs: DataFrame, levels: dict[str, Column], weights: dict[str, float], tokens: Column | None = None,
                   total: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Decide how often each document goes into a mix that meets the target weights.

    ``levels`` names the tree's levels from the root down and how to find each
    for a document, such as domain, lang and source.  ``tokens`` is a document's
    size (by default its words) and ``total`` the size of the mix (by default
    all that ``docs`` holds).  A leaf's budget is read from epochs, each a
    shuffle of its documents seeded with ``seed``: whole epochs first, then a
    prefix of the next one, up to the document in which the budget ends.

    Returns ``docs`` with ``copies`` added (replacing a column of that name): 0
    for documents left out.  Texts are not shuffled, only their sizes.  Null
    level values count as "", null texts hold no tokens and are taken with the
    whole epochs, and repeated rows share their fate.  An empty table stays so.
    """
    names = [f"_{name}" for name in levels]
    size = F.coalesce(tokens if tokens is not None else F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    placed = docs.withColumns({f"_{name}": F.coalesce(place.cast("string"), F.lit("")) for name, place in levels.items()})
    slim = staged(placed.select("doc_id", *names, size.alias("_size")), "sizes")
    held = staged(slim.groupBy(*names).agg(F.sum("_size").alias("held")), "leaves")
    if total is None:
        total = held.agg(F.sum("held")).first()[0] or 0
    epochs = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held"))).otherwise(0).cast("int")
    leaves = staged(leaf_budgets(held, names, weights, total, max_epochs)
                    .withColumn("_epochs", epochs).withColumn("_rest", F.col("budget") - F.col("held") * F.col("_epochs"))
                    .select(*names, "_epochs", "_rest"), "budgets")
    draw = F.xxhash64(F.lit(seed), "_epochs", "doc_id")
    ordered = running_total(slim.join(leaves, names).withColumn("_draw", draw), names, "_draw", "_size", "_before")
    ends = staged(leaves.drop("_rest").join(
        ordered.where("_before >= _rest").groupBy(*names).agg(F.min("_draw").alias("_end")), names, "left"), "ends")
    in_prefix = F.coalesce(F.col("_draw") < F.col("_end"), F.lit(True)).cast("int")
    return (placed.join(ends, names).withColumn("_draw", draw)
            .withColumn("copies", F.col("_epochs") + in_prefix)
            .select(*(c for c in docs.columns if c != "copies"), "copies"))
