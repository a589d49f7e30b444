"""Mix sources to target weights by budgets passed down a tree.

Documents are the leaves' stock in a tree of domains, languages and
sources. A token budget starts at the root and is divided by weight at each
node. A child that can't spend its share, even with its documents repeated
as often as allowed, gives the rest to its siblings; only what all of them
can't spend is left to the levels above. Each leaf then takes whole passes
over its documents and a last, partial one: the first documents of a seeded
order whose tokens reach the rest of its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table

LEVELS = ("domain", "lang", "source")
# Most passes over one leaf's documents.
MAX_EPOCHS = 4
SEED = 42
# Ranges that a leaf's seeded order is cut into, so that no task orders a whole leaf.
_RANGE_BITS = 12
# Most leaves whose figures are sent to every task; beyond that they are joined by a shuffle.
BROADCAST_LEAVES = 50_000

# Target weights among siblings; what isn't named has weight 1.
WEIGHTS = {("long",): 2.0, ("article",): 5.0, ("short",): 1.0,
           ("article", "en"): 4.0, ("long", "en"): 4.0, ("short", "en"): 4.0}


def token_count(text: Column) -> Column:
    """Words of a text, counted as runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_domain(tokens: Column) -> Column:
    """Kind of document by its length: short, article or long."""
    return F.when(tokens < 100, "short").when(tokens < 2000, "article").otherwise("long")


def _weight(path: Sequence[Column], weights: Mapping[tuple[str, ...], float]) -> Column:
    """Weight of the node at ``path``."""
    out = F.lit(1.0)
    for names, weight in weights.items():
        if len(names) == len(path):
            same = reduce(lambda a, b: a & b, [c.eqNullSafe(F.lit(n)) for c, n in zip(path, names)])
            out = F.when(same, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(stock: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float,
                 max_epochs: int) -> DataFrame:
    """The token ``budget`` as divided among the leaves.

    ``stock`` has a row for each leaf with its ``tokens``. Going down,
    siblings that can spend least for their weight are served first; what
    remains is divided among the others by weight.
    """
    nodes = stock.select(*levels, (F.col("tokens") * max_epochs).cast("double").alias("room"))
    passed = nodes.agg(F.coalesce(F.sum("room"), F.lit(0.0)).alias("room")) \
        .select(F.least(F.lit(float(budget)), "room").alias("budget"), F.lit(0).alias("_root"))
    above: list[str] = ["_root"]
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        children = nodes.groupBy(*path).agg(F.sum("room").alias("room")) \
            .withColumn("weight", _weight([F.col(c) for c in path], weights)).withColumn("_root", F.lit(0))
        parents = passed.select(*[F.col(c).alias(f"_p_{c}") for c in above], F.col("budget").alias("given"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in above])
        # Order by how soon a child's room is used up as budgets grow in proportion to weights.
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *path)
        before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        rate = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
        reached = F.when(F.col("room") > rate * F.col("weight"), rate)
        passed = (children.join(parents, same).withColumn("_rate", reached)
                  # The first child that isn't used up sets the rate for all after it.
                  .withColumn("_rate", F.first("_rate", ignorenulls=True).over(
                      order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .select(*path, F.coalesce(F.least("room", F.col("_rate") * F.col("weight")), "room").alias("budget")))
        above = path
    return passed


def mixed(docs: DataFrame, weights: Mapping[tuple[str, ...], float] = WEIGHTS, share: float = 1.0,
          max_epochs: int = MAX_EPOCHS, seed: int = SEED, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Choose documents so that the tokens of each leaf follow the weights.

    ``docs`` has ``doc_id``, ``text`` and the columns of ``levels``; a
    missing ``domain`` is told from the text's length. ``weights`` maps a
    path of names to its weight among its siblings, above zero. The budget
    is ``share`` of all tokens. Returns every chosen row of ``docs`` with
    ``mix`` added: a struct of the ``epoch`` (from 0) and the row's
    ``tokens``. A row chosen in several epochs comes once for each.

    A leaf's last pass takes documents until their tokens reach the budget,
    so it may go over by less than one document. Null names make a leaf of
    their own. Texts without words hold no tokens; they come with every
    full pass and where their turn comes in the partial one. Repeated
    rows of an id stay together. An empty table gives no rows.
    """
    own_domain = "domain" in docs.columns
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), token_count(F.col("text")).alias("tokens")) \
        .select("row", "id", "tokens", *[(text_domain(F.col("tokens")) if name == "domain" and not own_domain
                                          else F.col(f"row.{name}")).cast("string").alias(name) for name in levels])
    sizes = rows.select("id", "tokens", *levels).checkpoint()
    stock = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total, leaves = stock.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count(F.lit(1))).first()

    def joined(a: DataFrame, by_leaf: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table of one row for each leaf; it is sent to every task only if it is small."""
        keyed = by_leaf.withColumnsRenamed({c: f"_of_{c}" for c in levels})
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in levels])
        return a.join(F.broadcast(keyed) if leaves <= BROADCAST_LEAVES else keyed, same, how) \
            .drop(*[f"_of_{c}" for c in levels])

    budgets = leaf_budgets(stock, levels, weights, share * total, max_epochs)
    # A little slack, so that rounding doesn't turn a full pass into an almost full one.
    passes = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = joined(stock, budgets).withColumn("passes", passes) \
        .select(*levels, "passes", (F.col("budget") - F.col("passes") * F.col("tokens")).alias("rest")).checkpoint()

    def place(id: str) -> Column:
        """Position of a document in its leaf's last, partial pass."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "passes", id), 1)

    ordered = joined(sizes, plan.where("rest >= 0.5")).withColumn("place", place("id")) \
        .withColumn("range", F.shiftright("place", 63 - _RANGE_BITS))
    so_far = Window.partitionBy(*levels).orderBy("range")
    # The range in which the leaf's budget is reached, and the tokens before it.
    last = ordered.groupBy(*levels, "range").agg(F.sum("tokens").alias("held")) \
        .withColumn("before", F.sum("held").over(so_far) - F.col("held")) \
        .withColumnRenamed("range", "last_range")
    last = joined(last, plan).where("before < rest AND before + held >= rest").select(*levels, "last_range", "before")
    in_order = Window.partitionBy(*levels).orderBy("place")
    ends = (joined(ordered, last).where("range = last_range")
            .withColumn("reached", F.col("before") + F.sum("tokens").over(in_order))
            .where("reached >= rest").groupBy(*levels).agg(F.min("place").alias("end")))
    cuts = joined(plan, ends, "left").select(*levels, "passes", "end").checkpoint()

    times = F.col("passes") + F.coalesce((place("id") <= F.col("end")).cast("int"), F.lit(0))
    return (joined(rows, cuts).withColumn("times", times.cast("int")).where("times > 0")
            .select("row", "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
            .select(*[F.col(f"row.{c}") for c in docs.columns if c != "mix"], F.struct("epoch", "tokens").alias("mix")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and epochs of the ``documents`` that bring the corpus to its target weights."""
    return mixed(corpus_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "mix.epoch", "mix.tokens")
