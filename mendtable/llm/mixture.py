"""Mix corpus sources to target weights with a token budget.

Domains, their languages and their sources form a tree.  The budget goes down the tree by weight.  A node
with too few tokens for its share takes all it can give, and its shortage goes to its siblings.  A node's
supply is that of its whole subtree, so a shortage leaves a parent only when all its children are used up.
Each source then gives whole seeded epochs, and from the last one a prefix of its shuffled documents.  The
document at its end is in if that lands nearer the target, so a source misses it by half a document at most.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import small, stored

LEVELS = ["domain", "lang", "source"]


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight given for a node's name; 1 for names without one."""
    return sum((F.when(F.col(level) == name, F.lit(float(w) - 1)).otherwise(0.0) for name, w in weights.items()), F.lit(1.0))


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``share``: each node's part of ``budget`` by ``weight``, at most its ``supply``.

    What a node can't use goes to its siblings by weight.  In order of supply per weight, the level that
    the remaining budget gives the remaining siblings rises while nodes fill up and falls afterwards, so
    its highest value is the level that all unfilled siblings get.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *LEVELS)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (nodes.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
            .withColumn("share", F.least(F.col("supply").cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def plan_mixture(rows: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: int | None = None, max_epochs: int = 4) -> DataFrame:
    """(domain, lang, source, tokens, target, epochs, rest): what each source gives.

    ``rows`` holds domain, lang, source and n_tokens.  ``epochs`` is the number of whole passes and ``rest``
    the tokens to take from the next.  Without a budget, the mix is as large as the corpus.  No source gives
    more than ``max_epochs`` passes.  Those with that many ``epochs`` have reached the limit, and their siblings make up for it.
    """
    leaves = rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))
    for level in LEVELS:
        leaves = leaves.where(_weight(level, weights.get(level, {})) > 0)
    leaves = stored(leaves, "sources")
    supply = leaves.withColumn("supply", F.col("tokens") * max_epochs)
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] if budget is None else budget
    above = leaves.select(F.lit("all").alias("root"), F.lit(float(total)).alias("budget")).distinct()
    parent = ["root"]
    for depth, level in enumerate(LEVELS, 1):
        path = LEVELS[:depth]
        nodes = supply.groupBy(F.lit("all").alias("root"), *path).agg(F.sum("supply").alias("supply"))
        nodes = nodes.select("*", *[F.lit("").alias(x) for x in LEVELS[depth:]]).join(above, parent)
        shares = share_out(nodes.withColumn("weight", _weight(level, weights.get(level, {}))), parent)
        parent = ["root", *path]
        above = shares.select(*parent, F.col("share").alias("budget"))
    target = F.floor(F.col("budget") + 1e-6)
    epochs = F.when(F.col("tokens") > 0, F.floor(target / F.col("tokens"))).otherwise(0)
    return (leaves.join(above.drop("root"), LEVELS).withColumn("target", target).withColumn("epochs", epochs.cast("long"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("tokens")).drop("budget"))


def _shuffle_place(seed: int) -> Column:
    """A document's place, from 0 to 2^63, in its source's next shuffled epoch."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), "epochs"), 1)


def _last_places(rows: DataFrame, plan: DataFrame, seed: int, rows_per_task: int = 50_000) -> DataFrame:
    """Add ``last`` to the plan: the place of the last document in the last epoch's prefix (-1: none).

    The prefix ends where its tokens are nearest to ``rest``.  Token sums per bucket of places show in which
    bucket that is.  Only this one is sorted.
    """
    buckets = F.floor(F.col("n_docs") / rows_per_task) + 1
    placed = (rows.join(small(plan.select(*LEVELS, "n_docs", "epochs", "rest")), LEVELS).withColumn("place", _shuffle_place(seed))
              .withColumn("bucket", F.floor(F.col("place") / F.lit(2.0**63) * buckets)))
    sums = placed.groupBy(*LEVELS, "bucket").agg(F.sum("n_tokens").alias("sum"), F.max("place").alias("end"), F.first("rest").alias("rest"))
    sums = sums.withColumn("upto", F.sum("sum").over(Window.partitionBy(*LEVELS).orderBy("bucket")))
    whole = sums.where("upto <= rest").groupBy(*LEVELS).agg(F.max("end").alias("last"))
    cut = sums.where("upto > rest and upto - sum <= rest").groupBy(*LEVELS).agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("sum")).alias("before")), "bucket").alias("c"))
    run = Window.partitionBy(*LEVELS).orderBy("place")
    upto, before = (F.coalesce(F.sum("n_tokens").over(run.rangeBetween(Window.unboundedPreceding, end)), F.lit(0)) for end in (0, -1))
    part = (placed.join(small(cut.select(*LEVELS, "c.*")), [*LEVELS, "bucket"])
            .withColumn("middle", F.col("before") + (upto + before) / 2).where("middle <= rest")
            .groupBy(*LEVELS).agg(F.max("place").alias("last")))
    last = whole.union(part).groupBy(*LEVELS).agg(F.max("last").alias("last"))
    return plan.join(last, LEVELS, "left").fillna(-1, ["last"])


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], budget: int | None = None,
        max_epochs: int = 4, seed: int = 42) -> DataFrame:
    """The mixed corpus, one row per copy: doc (the whole input row), domain, lang, source, epoch.

    ``domain`` gives a row's domain.  ``weights`` maps "domain", "lang" and "source" to the weights of
    named nodes among their siblings (others weigh 1; 0 leaves a node out).  A source is repeated up to
    ``max_epochs`` times; what it then lacks comes from its siblings, then from further branches.  Tokens are runs of characters
    other than white space.  A text without tokens costs nothing and goes with its place in the shuffle.
    Null domains, languages and sources count as "unknown".  Rows that repeat a doc_id stay together.
    """
    leaf = [F.coalesce(c, F.lit("unknown")).alias(name) for c, name in zip((domain, F.col("lang"), F.col("source")), LEVELS, strict=True)]
    rows = stored(docs.select(*leaf, "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens")), "tokens")
    plan = stored(_last_places(rows, stored(plan_mixture(rows, weights, budget, max_epochs), "shares"), seed), "mixture")
    copies = F.col("epochs") + F.when(_shuffle_place(seed) <= F.col("last"), 1).otherwise(0)
    return (docs.select(*leaf, "doc_id", F.struct("*").alias("doc")).join(small(plan.select(*LEVELS, "epochs", "last")), LEVELS)
            .withColumn("copies", copies).where("copies > 0")
            .select("doc", *LEVELS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch")))
