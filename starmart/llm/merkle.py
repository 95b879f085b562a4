"""A tamper-evident manifest: one hash tree per source, and one over the sources.

Leaves stand in the order of their ids without being sorted.  Per source, a
bitmap of the ids is kept as 64-bit words, of which only those that hold an
id are stored; partial bitmaps merge by a bitwise or.  A directory of running
bit counts turns "how many ids are smaller" -- a rank query -- into a look at
one word.  Ranks are leaf coordinates: every 16 neighbours meet by key, each
in its slot of an array, and their hash is a node of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, as a power of two.
FANOUT_BITS = 4
#: Ids in a word of the bitmap, and words that share one running sum, as powers of two.
WORD_BITS, BLOCK_BITS = 6, 20
#: Half of all words that 64-bit ids can fall into.
HALF = 1 << 63 - WORD_BITS


def digest(*values: Column) -> Column:
    """SHA-256, as lower-case hex, of the values one after the other.

    A value is written as its length in bytes, a colon and its text, and as
    ``-`` if it is NULL, so no two different rows read alike.
    """
    texts = [value.cast("string") for value in values]
    written = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*written), 256)


def tree_name(source: Column) -> Column:
    """A name for each source's tree that sorts as the sources do, NULL first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def with_directory(words: DataFrame, bits: int) -> DataFrame:
    """``words`` (tree, word, n, bits) with ``start``, the ids in smaller words, and the tree's ``size``.

    Running sums cover blocks of neighbouring words, and the blocks have a
    directory of their own, so no large tree is summed up in one place.
    """
    block = F.shiftright("word", BLOCK_BITS)
    order = Window.partitionBy("tree", block).orderBy("word")
    summed = words.withColumn("start", F.sum("n").over(order) - F.col("n"))
    if bits <= BLOCK_BITS:
        return summed.withColumn("size", F.sum("n").over(Window.partitionBy("tree", block)))
    blocks = words.groupBy("tree", block.alias("word")).agg(F.sum("n").alias("n"), F.lit(0).alias("bits"))
    before = with_directory(blocks, bits - BLOCK_BITS).select("tree", F.col("word").alias("block"), F.col("start").alias("before"), "size")
    found = summed.withColumn("block", block).join(before, ["tree", "block"])
    return found.select("tree", "word", "n", "bits", (F.col("start") + F.col("before")).alias("start"), "size")


def tree_height(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return sum((size > F.lit(1 << bits)).cast("int") for bits in range(0, 63, FANOUT_BITS))


def with_places(leaves: DataFrame, ids: DataFrame) -> DataFrame:
    """``leaves`` (tree, doc_id, hash, ...) with the place ``at`` in the tree and the tree's ``height``.

    ``ids`` has the tree and doc_id of the same rows.  Rows without an id
    come first; rows that share an id stand in the order of their hashes.
    """
    word = F.coalesce(F.shiftright("doc_id", WORD_BITS) + HALF + 1, F.lit(0))
    own_bit = F.coalesce(F.col("doc_id").bitwiseAND((1 << WORD_BITS) - 1), F.lit(0)).cast("int")
    placed = lambda rows: rows.withColumn("word", word).withColumn("own_bit", own_bit)
    mask, lower = F.expr("shiftleft(1L, own_bit)"), F.expr("~shiftleft(-1L, own_bit)")
    bitmaps = placed(ids).groupBy("tree", "word").agg(F.count("*").alias("n"), F.bit_or(mask).alias("bits"))
    ranks = with_directory(stored(bitmaps), 65 - WORD_BITS)
    found = placed(leaves).join(ranks, ["tree", "word"])
    all_different = F.bit_count("bits") == F.col("n")
    smaller = F.bit_count(F.col("bits").bitwiseAND(lower))
    by_hash = F.row_number().over(Window.partitionBy("tree", "word").orderBy("own_bit", "hash")) - 1
    counted = found.where(all_different).withColumn("at", F.col("start") + smaller)
    counted = counted.unionByName(found.where(~all_different).withColumn("at", F.col("start") + by_hash))
    return counted.select(*leaves.columns, "at", tree_height(F.col("size")).alias("height"))


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``at``, their place in the order of ``key``, sorted in many partitions."""
    ordered = stored(rows.orderBy(key).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row per partition.
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = ordered.withColumn("part", part).join(F.broadcast(before), "part")
    return found.withColumn("at", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("place", "part", "before")


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The levels above ``nodes`` (tree, at, height, hash), lowest first; each node has its children in ``slots``."""
    levels: list[DataFrame] = []
    for level in range(1, (nodes.agg(F.max("height")).first()[0] or 0) + 1):
        below = levels[-1] if levels else nodes
        child = F.struct(F.col("at").bitwiseAND((1 << FANOUT_BITS) - 1).cast("int"), F.col("hash"))
        runs = below.where(F.col("height") >= level).groupBy("tree", "height", F.shiftright("at", FANOUT_BITS).alias("at"))
        keyed = runs.agg(F.map_from_entries(F.collect_list(child)).alias("keyed"))
        slots = F.transform(F.sequence(F.lit(0), F.size("keyed") - 1), lambda slot: F.element_at("keyed", slot))
        filled = keyed.select("tree", "height", "at", slots.alias("slots"))
        levels.append(stored(filled.withColumn("hash", F.sha2(F.array_join("slots", ""), 256))))
    return levels


def roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The ``hash`` at the top of each tree; a lone node is its own."""
    tops = [level.where(F.col("height") == at).select("tree", "height", "hash") for at, level in enumerate([nodes, *levels])]
    found = tops[0]
    for top in tops[1:]:
        found = found.union(top)
    return found


def with_proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``proof``, the siblings that lead to the root, and the ``top`` of their tree.

    ``tops`` has for each tree its height, its root ``top`` and the proof
    that leads on from there.  Proofs are handed down from level to level.
    """
    for at in range(len(levels), -1, -1):
        here = [nodes, *levels][at]
        parents = tops.where(F.col("height") == at).select("tree", F.lit(0).cast("long").alias("parent"), F.lit(None).cast("array<string>").alias("family"), "proof", "top")
        if at < len(levels):
            parents = parents.union(above)
        slot = F.col("at").bitwiseAND((1 << FANOUT_BITS) - 1).cast("int")
        step = F.struct(
            F.array_join(F.slice("family", F.lit(1), slot), "").alias("before"),
            F.array_join(F.slice("family", slot + 2, F.lit(1 << FANOUT_BITS)), "").alias("after"),
        )
        proof = F.when(F.col("family").isNull(), F.col("proof")).otherwise(F.concat(F.array(step), "proof"))
        found = here.withColumn("parent", F.shiftright("at", FANOUT_BITS)).join(parents, ["tree", "parent"])
        found = found.select(*here.columns, proof.alias("proof"), "top")
        if at:
            above = found.select("tree", F.col("at").alias("parent"), F.col("slots").alias("family"), "proof", "top")
    return found


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its siblings."""
    return F.aggregate(proof, leaf, lambda hash, step: F.sha2(F.concat(step["before"], hash, step["after"]), 256))


def build_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """doc_id, ``leaf``, ``subroot`` of its source, ``root``, ``proof`` and ``received_leaf`` of every row.

    A leaf is the digest of a row's ``FIELDS``; other columns don't count.
    ``proof`` lists, from the leaf's level to the root, what stands
    ``before`` and ``after`` the node on the way: :func:`folded` leads from a
    leaf to the root.  ``received`` is the text as it arrived somewhere
    else; its leaf leads to the same root only if nothing changed.

    Any field may be NULL.  Rows without an id come first in their source,
    and of rows that share an id the one with the smaller leaf.  Repeated
    rows are leaves of their own.  An empty table gives an empty manifest.
    """
    tree = tree_name(F.col("source")).alias("tree")
    fields = [F.col(name) for name in FIELDS]
    leaves = docs.select(tree, "doc_id", digest(*fields).alias("hash"), digest(*fields[:-1], F.col("text") if received is None else received).alias("received_leaf"))
    leaves = stored(with_places(leaves, docs.select(tree, "doc_id")))
    levels = grown(leaves)
    sources = numbered(roots(leaves, levels), "tree").withColumnRenamed("height", "own_height")
    size = F.lit(sources.count())
    sources = sources.select(F.lit("").alias("tree"), "at", tree_height(size).alias("height"), "hash", F.col("tree").alias("source_tree"), "own_height")
    upper = grown(sources)
    whole = roots(sources, upper).select("tree", "height", F.col("hash").alias("top"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    proven = with_proofs(sources, upper, whole)
    tops = stored(proven.select(F.col("source_tree").alias("tree"), F.col("own_height").alias("height"), "proof", F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top")))
    return with_proofs(leaves, levels, tops).select("doc_id", F.col("hash").alias("leaf"), "top.subroot", "top.root", "proof", "received_leaf")
