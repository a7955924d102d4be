"""Mix sources to target weights by budgets that flow down a tree.

The tree's levels are columns, such as domain, language and source. The total budget of
tokens is shared out from the root: each child gets its weight's part of its parent's
budget, up to what the documents below it can give in ``max_epochs`` passes. What a child
can't use goes to its siblings first; only when all of them are full does the rest go
back to the level above. Each leaf then takes its budget in seeded order: whole epochs,
and from the last one the documents whose tokens come first.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.session import new_work_dir

SLICES = 4096


def share_out(budget: float, weights: dict, room: dict) -> dict:
    """Divide a budget by weight among children with limited room; what one can't take goes to the others."""
    given, open_ = dict.fromkeys(weights, 0.0), {child for child in weights if weights[child] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[child] for child in open_)
        full = {child for child in open_ if budget * weights[child] / total >= room[child] - given[child]}
        if not full:
            for child in open_:
                given[child] += budget * weights[child] / total
            break
        for child in full:
            budget -= room[child] - given[child]
            given[child] = room[child]
        open_ -= full
    return given


def leaf_budgets(supply: dict[tuple, int], weights: dict[tuple, float], budget: float, max_epochs: float) -> dict[tuple, float]:
    """Tokens for each leaf. ``supply`` and ``weights`` are keyed by paths from the root.

    A child without a weight counts by its supply's share of its parent's; a weight of 0
    leaves a branch out, and its supply is room for nobody.
    """
    depth = len(next(iter(supply), ()))
    below: dict[tuple, float] = defaultdict(float)
    room: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for leaf, tokens in supply.items():
        usable = all(weights.get(leaf[:i], 1) > 0 for i in range(1, depth + 1))
        for i in range(depth + 1):
            below[leaf[:i]] += tokens
            room[leaf[:i]] += tokens * max_epochs if usable else 0
            if i:
                children[leaf[: i - 1]].add(leaf[:i])
    given = {(): min(budget, room[()])}
    for level in range(depth):
        for parent in [path for path in given if len(path) == level]:
            own = {child: weights.get(child, below[child] / max(below[parent], 1)) for child in children[parent]}
            given |= share_out(given[parent], own, room)
    return {leaf: given.get(leaf, 0.0) for leaf in supply}


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[tuple, float],
    tokens: str,
    budget: float | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The documents of a mixture, one row for each time that one is used, with its ``epoch`` (int, from 0).

    ``tokens`` names the column of document sizes (null counts as 0); documents of size 0
    are used once an epoch. ``budget`` defaults to the supply. ``weights`` maps paths, such
    as ``("news", "en")``, to weights among siblings. Null levels form branches of their
    own, named by None. Rows alike in all columns are used together. A column named
    ``epoch`` is replaced. The leaves' totals, not the documents, pass through the driver.
    ``docs`` must give the same rows each time it is read.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "_order", "_leaf")])
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    leaf = F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in levels]), {"ignoreNullFields": "false"})
    docs = docs.withColumns({"_leaf": leaf, "_order": order})
    path = new_work_dir(spark, "mixture")
    size = F.coalesce(F.col(f"`{tokens}`"), F.lit(0)).cast("bigint")
    docs.select("_leaf", *[F.col(f"`{c}`").cast("string").alias(f"level{i}") for i, c in enumerate(levels)], "_order", size.alias("n")).write.parquet(path)
    sizes = spark.read.parquet(path).withColumn("slice", F.floor(F.col("_order") / (2**64 / SLICES)))
    names = [f"level{i}" for i in range(len(levels))]
    leaves = {r["_leaf"]: r for r in sizes.groupBy("_leaf", *names).agg(F.sum("n").alias("n")).collect()}
    supply = {tuple(r[name] for name in names): r["n"] for r in leaves.values()}
    given = leaf_budgets(supply, weights, sum(supply.values()) if budget is None else budget, max_epochs)
    plan = []
    for key, row in leaves.items():
        own = given[tuple(row[name] for name in names)]
        whole = int(own // row["n"]) if row["n"] else 1
        plan.append((key, whole, float(own - whole * row["n"]) if row["n"] else 0.0))
    if not plan:
        return docs.drop("_leaf", "_order").withColumn("epoch", F.lit(0))
    # One row a leaf, whatever the number of documents.
    plan = F.broadcast(spark.createDataFrame(plan, "_leaf string, whole int, rest double"))
    # The slice of the order in which a leaf's last epoch ends, then the place within that slice.
    before = Window.partitionBy("_leaf").orderBy("slice")
    slices = sizes.groupBy("_leaf", "slice").agg(F.sum("n").alias("n"))
    slices = slices.withColumn("before", F.sum("n").over(before) - F.col("n")).join(plan, "_leaf")
    last = slices.where("before < rest and before + n >= rest").select("_leaf", "slice", "before", "rest")
    within = Window.partitionBy("_leaf").orderBy("_order")
    ends = sizes.join(F.broadcast(last), ["_leaf", "slice"]).withColumn("before", F.col("before") + F.sum("n").over(within) - F.col("n"))
    ends = ends.where("before < rest").groupBy("_leaf").agg(F.max("_order").alias("end"))
    uses = F.col("whole") + F.when(F.col("_order") <= F.col("end"), 1).otherwise(0)
    used = docs.join(plan, "_leaf").join(F.broadcast(ends), "_leaf", "left").withColumn("_uses", uses).where("_uses > 0")
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("_leaf", "_order")]
    return used.select(*columns, F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)).alias("epoch"))
