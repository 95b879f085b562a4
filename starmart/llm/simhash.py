"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints within a few bits of each other must meet without comparing
everything with everything.  The 64 bits are cut into three blocks; of two
fingerprints that differ in at most five bits, one block differs in at most
one.  The code words of the perfect binary Golay code are the anchors of a
block: every 23-bit word lies within three bits of one of them.  A
fingerprint is replicated to all anchors within four bits, so both
fingerprints of every such pair meet at the anchor nearest to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, stored
from starmart.llm.text import pieces, raw_text

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: First bit and number of bits of each block; an anchor's code has 23.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 23
GENERATOR = 0b101011100011  # of the binary Golay code
RADIUS = 3  # covering radius of the code
#: Fingerprints that one task compares with all of an anchor's.
SLICE = 20_000
#: Groups of anchors that a task takes one after the other.
SHARES_PER_TASK = 4
CELLS = 1 << 21


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half the shingle hashes have it."""
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for piece in pieces(text.lower()):  # of bytes: A-Z only
        words = carried + piece.split()
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(words) else ends
        spans = zip(starts.tolist(), ends[shingle - 1 :].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[-(shingle - 1) :] if shingle > 1 else []
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big") if total else 0


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (64 bits as a long) of each text; without words it is zero."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash(raw_text("text")).alias("fingerprint"))


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word, which is zero for code words only."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def steps_to_anchors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the changes of up to ``RADIUS + 1`` bits that lead to an anchor, and their number."""
    changes = [sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(CODE_BITS), n)]
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for change, syndrome in zip(changes, syndromes(np.array(changes)).tolist()):
        found[syndrome].append(change)
    table = np.zeros((1 << 11, max(map(len, found))), np.int64)
    for syndrome, own in enumerate(found):
        table[syndrome, : len(own)] = own
    return table, np.array(list(map(len, found)))


def to_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A copy of each fingerprint for every anchor near it; ``home`` marks the nearest."""
    table, count = steps_to_anchors()
    for frame in frames:
        values = frame["fingerprint"].to_numpy().view(np.uint64)
        for block, (first, size) in enumerate(BLOCKS):
            word = (values >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64)
            syndrome = syndromes(word)
            row = np.repeat(np.arange(len(word)), count[syndrome])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count[syndrome]) - count[syndrome], count[syndrome])
            anchor = word[row] ^ table[syndrome[row], nth]
            yield pd.DataFrame({
                "anchor": (anchor | block << CODE_BITS).astype(np.int32),
                "fingerprint": frame["fingerprint"].to_numpy()[row],
                "home": nth == 0,
            })


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_all(share: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """The links of every anchor in a share."""
    share = share.sort_values(["anchor", "slice"])
    anchor, part, values, home = (share[name].to_numpy() for name in ("anchor", "slice", "fingerprint", "home"))
    ends = [*(np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1).tolist(), len(anchor)]
    links = [compare(values[a:b], home[a:b], max_bits) for a, b in zip([0, *ends], ends)]
    return pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def compare(values: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join the fingerprints of one anchor: one per fingerprint at most, not all pairs."""
    bits, homes = values.view(np.uint64), np.flatnonzero(home)
    label, rows = np.arange(len(bits)), max(1, CELLS // len(bits))
    for first in range(0, len(homes), rows):
        own = homes[first : first + rows]
        a, b = np.nonzero(np.bitwise_count(bits[own][:, None] ^ bits[None, :]) <= max_bits)
        a = own[a]
        if len(a) > len(own):  # more than each with itself
            linked = np.flatnonzero(label != np.arange(len(label)))
            label = forest(np.concatenate([a, linked]), np.concatenate([b, label[linked]]), len(label))
    linked = np.flatnonzero(label != np.arange(len(label)))
    return np.stack([values[linked], values[label[linked]]], axis=1)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` (up to five)
    bits are linked; the component id is the smallest doc_id that links
    lead to.  Texts without words share fingerprint zero and are linked.
    Equal fingerprints are compared once.  An anchor with many fingerprints
    is dealt out in slices, each against all of the anchor.  A NULL doc_id
    takes part, and names a component only if no other id is in it.
    """
    if max_bits > 5:
        raise ValueError("three blocks find pairs of at most five differing bits")
    prints = stored(fingerprints(docs, shingle))
    distinct = prints.select("fingerprint").distinct()
    near = distinct.mapInPandas(to_anchors, "anchor int, fingerprint long, home boolean")
    # At most 3 x 4096 anchors, whatever the number of documents.
    slices = near.groupBy("anchor").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("fingerprint"), "slices").cast("int")
    dealt = near.join(F.broadcast(slices), "anchor").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = dealt.select("anchor", "slice", "fingerprint", (F.col("home") & (own == F.col("slice"))).alias("home"))
    shares = SHARES_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("anchor", "slice"), F.lit(shares))
    links = dealt.groupBy(share).applyInPandas(lambda group: compare_all(group, max_bits), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(classes).groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(named, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, unchanged: the one with the smallest doc_id.

    Different texts may share a doc_id, so documents are told apart by their
    text too, and of those with one id a hash of the text decides.  Documents
    without an id come last.  Of a repeated row one copy stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_bits).select("component_id").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
    return rows.join(kept, rows["key"] == kept["component_id"], "left_semi").dropDuplicates(["key"]).select("row.*")
