"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget is handed down the tree.  Each node shares its budget among its
children by weight; what a child cannot use (its documents times the allowed epochs)
goes to its siblings, and only what a whole subtree cannot use goes to the subtree's
own siblings.  Every leaf then reads its documents in a seeded order, a new one for
each epoch, until its budget is reached.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.ordered import materialize

#: Up to this many leaves, their table is sent to the documents; beyond it, both are shuffled.
MOST_SENT_LEAVES = 20_000


def _place(key: Column, epoch: Column, seed: int) -> Column:
    """Place of a document in an epoch's order: 63 hashed bits."""
    return F.shiftrightunsigned(F.xxhash64(key, epoch, F.lit(seed)), 1)


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to siblings with ``capacity`` and ``weight``, whose parents have ``parent_budget``."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Siblings that fill up first come first; the others share what is left by weight.
    return (nodes.where("weight > 0").withColumn("_level", left / weights)
            .withColumn("_full", F.col("capacity") <= F.col("weight") * F.col("_level"))
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(siblings))
            .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("weight") * F.col("_level"))))


def leaf_budgets(sized: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float | None = None,
                 max_epochs: int = 4) -> DataFrame:
    """``levels, tokens, budget`` for each leaf of the tree that the ``levels`` columns of ``sized`` span.

    ``weights`` holds weights by path from the top, e.g. ``("web", "de"): 2.0``; nodes it
    does not name weigh 1, and weight 0 leaves a subtree out.  Without ``budget`` the
    mixture has as many tokens as the documents.  A null level is a node of its own.
    """
    name = F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in levels])
    leaves = materialize(sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
                         .withColumn("capacity", F.col("tokens").cast("double") * max_epochs).withColumn("node", name))
    total = leaves.agg(F.sum("tokens").cast("double").alias("tokens"), F.sum("capacity").alias("capacity")).first()
    whole = min(total.tokens or 0.0 if budget is None else float(budget), total.capacity or 0.0)
    parents: list[str] = []
    for depth in range(1, len(levels) + 1):
        node = F.substring_index("node", "\x1f", depth)
        named = {"\x1f".join(path): float(w) for path, w in weights.items() if len(path) == depth}
        weight = F.lit(1.0)
        if named:
            listed = F.create_map(*map(F.lit, chain.from_iterable(named.items())))
            weight = F.coalesce(F.try_element_at(listed, F.col("node")), F.lit(1.0))
        children = (leaves.select(node.alias("node"), "capacity").groupBy("node").agg(F.sum("capacity").alias("capacity"))
                    .withColumn("parent", F.substring_index("node", "\x1f", depth - 1)).withColumn("weight", weight))
        held = children.join(given, parents) if parents else children.withColumn("parent_budget", F.lit(whole))
        given = _share(held, ["parent"]).select(F.col("node").alias("parent"), F.col("budget").alias("parent_budget"))
        parents = ["parent"]
    return leaves.join(given.withColumnRenamed("parent", "node"), "node").select(
        *levels, "tokens", F.col("parent_budget").alias("budget"))


def leaf_cuts(sized: DataFrame, levels: list[str], budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf, its number of whole ``epochs`` and the last place (``cut``) taken of the next one."""
    plan = budgets.select(*[F.col(c).alias(f"_{c}") for c in levels],
                          F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
                          (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"))
    rows = (_at_leaves(sized, levels, plan).where("rest > 0")
            .select(*[f"_{c}" for c in levels], "tokens", "rest", _place(F.col("doc_id"), F.col("epochs"), seed).alias("place"))
            .withColumn("part", F.shiftright("place", 51)))
    leaf = [f"_{c}" for c in levels]
    earlier = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*leaf, "part", "rest").agg(F.sum("tokens").alias("_part_tokens"))
             .withColumn("_before", F.coalesce(F.sum("_part_tokens").over(earlier), F.lit(0)))
             .where("_before < rest and _before + _part_tokens >= rest"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*leaf, "part"]]
    last = rows.alias("r").join(parts.alias("p"), same).select(*[F.col(f"r.{c}") for c in leaf], "place", "tokens", "r.rest", "_before")
    within = Window.partitionBy(*leaf).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (last.where("tokens > 0").withColumn("_before", F.col("_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .where("_before < rest").groupBy(*leaf).agg(F.max("place").alias("cut"))
            .select(*[F.col(c).alias(f"c{c}") for c in leaf], "cut"))
    same = [F.col(c).eqNullSafe(F.col(f"c{c}")) for c in leaf]
    # A rest that rounding left beyond the last document takes the whole epoch.
    return plan.join(cuts, same, "left").select(*leaf, "epochs", F.when(F.col("rest") < 0.5, -1).otherwise(
        F.coalesce("cut", F.lit((1 << 63) - 1))).alias("cut"))


def _at_leaves(docs: DataFrame, levels: list[str], table: DataFrame) -> DataFrame:
    return docs.join(table, [docs[c].eqNullSafe(table[f"_{c}"]) for c in levels])


def times_taken(docs: DataFrame, levels: list[str], cuts: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``times``: how many epochs of the mixture hold the document; those with none are left out."""
    found = _at_leaves(docs, levels, cuts)
    place = _place(docs["doc_id"], cuts["epochs"], seed)
    times = (cuts["epochs"] + (place <= cuts["cut"]).cast("int")).cast("int")
    return found.select(*[docs[c] for c in docs.columns], times.alias("times")).where("times > 0")


def mix(docs: DataFrame, levels: list[str], tokens: Column, weights: dict[tuple[str, ...], float], budget: float | None = None,
        max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """``docs`` with ``times``, how often the mixture reads each document (``doc_id``).

    ``tokens`` counts a document's tokens; null counts as none.  A leaf overshoots its
    budget by less than its last document.  Rows that repeat an id are taken together.
    Documents without tokens follow their leaf's order; leaves without tokens are left out.
    """
    sized = materialize(docs.select("doc_id", *levels, F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens")))
    cuts = materialize(leaf_cuts(sized, levels, leaf_budgets(sized, levels, weights, budget, max_epochs), seed))
    if cuts.count() <= MOST_SENT_LEAVES:
        cuts = F.broadcast(cuts)
    return times_taken(docs, levels, cuts, seed)
