"""Mixing sources to target weights.

Each source gets a share of the mix by weight, at most a fixed number of repeats of its
text. Its documents are dealt into blocks in a random order and repeated until the share
is reached. A splitting tree then deals the blocks to the output shards: at every node,
the blocks of all sources are divided between two halves of the shards as if drawn
without replacement (a multivariate hypergeometric draw), so every shard is a small copy
of the whole mix and all of them have exactly their share of blocks. Only quotas pass
down the tree, a few numbers for each source and node; documents are then placed by a join
with the quotas and shuffled within their shard.

Everything is drawn from hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventfold.llm.runtime import staged

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Size of the mix as a multiple of all sources' sizes, and the most a document is repeated.
TOTAL = 1.5
REPEATS = 2
SEED = 7
# Words in a block and in an output shard, about.
BLOCK_WORDS = 100_000
SHARD_WORDS = 1_000_000


def word_count(text: Column | str) -> Column:
    """Number of words, runs of characters other than ASCII white space; null has none."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    words = F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, " +")))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, repeats: int = REPEATS) -> DataFrame:
    """``source``, its number by name, ``source_size`` and ``target`` for each source of ``sizes`` (columns source
    and size).

    Targets are in proportion to the weights until a source reaches ``repeats`` times its
    size; what it cannot take is shared by the others. Sources that reach their limit are
    those with the least limit for their weight, so one pass in that order finds them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    # The level is what one unit of weight gets if all sources before this one are at their limit.
    level = (total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * repeats)
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", F.row_number().over(by_name).alias("source_no"), "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target")))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def hypergeometric(population: Column, hits: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` things, drawn without replacement from ``population`` of which
    ``hits`` count, do count: the quantile of this distribution at ``uniform`` (0 to 1).

    Probabilities are built up relative to each other over ten standard deviations around
    the mean; beyond them lies less than doubles can tell."""
    def ratio(a: Column, k: Column) -> Column:  # of the probability of k + 1 to that of k
        return (a.hits - k) * (a.draws - k) / ((k + 1.0) * (a.others - a.draws + k + 1.0))

    def within(a: Column) -> Column:
        mean = a.draws * a.hits / F.greatest(a.hits + a.others, F.lit(1.0))
        width = 10 * F.sqrt(mean) + 10
        low = F.greatest(F.lit(0.0), a.draws - a.others, F.floor(mean - width).cast("double"))
        high = F.least(a.hits, a.draws, F.ceil(mean + width).cast("double"))
        return F.sequence(low.cast("long"), F.greatest(low, high).cast("long"))

    def total(a: Column, ks: Column) -> Column:
        return F.aggregate(
            ks, _struct(p=F.lit(1.0), sum=F.lit(0.0)),
            lambda s, k: _struct(p=s.p * ratio(a, k), sum=s["sum"] + s.p), lambda s: s["sum"])

    def quantile(a: Column, ks: Column, goal: Column) -> Column:
        return F.aggregate(
            ks, _struct(p=F.lit(1.0), sum=F.lit(0.0), k=ks[0]),
            lambda s, k: _struct(p=s.p * ratio(a, k), sum=s["sum"] + s.p, k=F.when(s["sum"] <= goal, k).otherwise(s.k)),
            lambda s: s.k)

    given = _struct(hits=hits.cast("double"), others=(population - hits).cast("double"), draws=draws.cast("double"))
    return _let(given, lambda a: _let(within(a), lambda ks: _let(total(a, ks) * uniform, lambda goal: quantile(a, ks, goal))))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to below 1 that depends on ``keys`` only."""
    return F.pmod(F.xxhash64(F.lit(SEED), *keys), F.lit(1 << 52)) / float(1 << 52)


def _left_half(quotas: Column, node: Column) -> Column:
    """The part of ``quotas`` that goes to a node's first child: half of all blocks, drawn
    without replacement. One source after the other gets its draw from what is left."""
    whole = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = _struct(taken=F.array().cast("array<bigint>"), rest=whole, draws=F.floor((whole + 1) / 2))

    def source(s: Column, i: Column) -> Column:
        quota = F.get(quotas, i)
        return _let(
            hypergeometric(s.rest, quota, s.draws, _uniform(node, i)),
            lambda k: _struct(taken=F.concat(s.taken, F.array(k)), rest=s.rest - quota, draws=s.draws - k))

    return F.aggregate(F.sequence(F.lit(0), F.size(quotas) - 1), start, source, lambda s: s.taken)


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal the blocks of all sources to 2 ** ``levels`` shards. ``quotas`` has source_no and
    blocks; the result has a row for each block: source_no, ``draw``, the block's number from 0
    on, and ``shard``."""
    tree = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("all")).where(F.size("all") > 0)
    tree = tree.select(F.lit(1).alias("node"), F.col("all.source_no").alias("sources"), F.col("all.blocks").alias("quotas"))
    for level in range(levels):
        if level % 8 == 7:  # by now there are many nodes: spread them
            tree = tree.repartition("node")
        halves = tree.withColumn("left", _left_half(F.col("quotas"), F.col("node")))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        tree = halves.select("sources", F.inline(F.array(
            _struct(node=F.col("node") * 2, quotas=F.col("left")), _struct(node=F.col("node") * 2 + 1, quotas=right))))
    dealt = tree.select("node", F.inline(F.arrays_zip(F.col("sources").alias("source_no"), F.col("quotas").alias("quota"))))
    upto = F.sum("quota").over(Window.partitionBy("source_no").orderBy("node"))
    return (
        dealt.withColumn("upto", upto).where("quota > 0")
        .select("source_no", F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1)).alias("draw"),
                (F.col("node") - (1 << levels)).alias("shard")))


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(SEED + seed), F.col("doc_id"), F.col("source"))


def mix(docs: DataFrame, sizes: DataFrame | None = None, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
        repeats: int = REPEATS) -> DataFrame:
    """The rows of ``docs`` (columns doc_id, source, size and any others) with ``source_size``,
    ``target`` and ``draws``: an array with the shard of each time the mix takes the document,
    empty if it does not. ``sizes`` are the same doc_id, source and size, if a stored table has
    them: they are read several times.

    ``size`` is the document's number of words. Documents are only taken whole. The one at
    which a source reaches its target is taken if the source's words then end nearer to the
    target than without it. A null source is a source of its own, last in the order of names. Documents without
    words are taken with their block. Repeated rows are documents of their own. Columns named
    like those added here are replaced.
    """
    others = [name for name in docs.columns if name not in ("source_size", "target", "draws")]
    narrow = docs.select("doc_id", "source", "size") if sizes is None else sizes
    # The other columns stay apart, whatever their names.
    docs = docs.select("doc_id", "source", "size", F.struct(*(f"`{name}`" for name in others)).alias("row"))
    targets = staged(source_targets(narrow, weights, total, repeats), "mix-targets")
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    levels = max(1, math.ceil(math.log2(max(words, 1.0) / SHARD_WORDS)))

    sources = targets.withColumn("n_blocks", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / BLOCK_WORDS))

    def in_blocks(rows: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "source_name")
        return rows.join(named, rows["source"].eqNullSafe(named["source_name"])).drop("source_name").withColumn(
            "block", F.pmod(_order(0), F.col("n_blocks")))

    # A block's place on the line of its source's words; the mix takes the line up to the
    # target, from the start again if the target is longer.
    along = Window.partitionBy("source_no").orderBy("block")
    blocks = (
        in_blocks(narrow).groupBy("source_no", "block", "source_size", "target").agg(F.sum("size").alias("block_size"))
        .withColumn("start", F.sum("block_size").over(along) - F.col("block_size"))
        .withColumn("place", F.row_number().over(along) - 1)
        .withColumn("n", F.count("*").over(Window.partitionBy("source_no")))
        .withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("left", F.round("target").cast("long") - F.col("again") * F.col("source_size") - F.col("start"))
        .where("left > 0").withColumn("draw", F.col("again") * F.col("n") + F.col("place")))
    blocks = staged(blocks, "mix-blocks")
    shards = split_quotas(blocks.groupBy("source_no").agg(F.count("*").alias("blocks")), levels)
    drawn = (
        blocks.join(shards, ["source_no", "draw"])
        .groupBy("source_no", "block")
        .agg(F.array_sort(F.collect_list(F.struct("again", "shard", "left", "block_size"))).alias("taken"))
        .withColumn("divided", F.exists("taken", lambda t: t["left"] < t["block_size"])))
    drawn = staged(drawn, "mix-draws")

    placed = in_blocks(docs).join(drawn, ["source_no", "block"], "left")
    # Only in a block that the target divides does it matter where a document stands.
    ahead = Window.partitionBy("source_no", "block").orderBy(_order(1), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.where("divided").withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0))).unionByName(
        placed.where("divided IS NULL OR NOT divided").withColumn("ahead", F.lit(0).cast("long")))
    # More than half of the document lies before the target.
    near = F.filter(
        F.coalesce("taken", F.array().cast(drawn.schema["taken"].dataType)),
        lambda t: ~F.col("divided") | (F.col("size") == 0) | (2 * (t["left"] - F.col("ahead")) > F.col("size")))
    return placed.withColumn("draws", F.transform(near, lambda t: t.shard)).select("row.*", "source_size", "target", "draws")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, in the columns of ``docs`` (doc_id, text, source, n_chars and any
    others): one row for each time a document is taken, gathered by shard and in random order
    within it."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count("text").alias("size"))
    taken = mix(row, staged(row.select("doc_id", "source", "size"), "document-sizes")).select("row", F.posexplode("draws").alias("copy", "shard"))
    return taken.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64(F.lit(SEED), "shard", "copy", "row.doc_id")).select("row.*")


def mix_shares(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, its ``size`` in words, its source's
    ``source_size`` and ``target``, the words ``taken`` of it, repeats included, and the
    ``shards`` that they go to, one for each time."""
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"), F.col("draws").alias("shards"))
