"""Phrases whose words occur together far more often than apart.

Frequent phrases are found by dynamic itemset counting.  The corpus is dealt
into shards that are scanned in a cycle.  Single words are counted from the
start; a longer phrase is counted from the first shard after both of its
parts -- all but its last, and all but its first word -- have reached the
threshold, until it has seen every shard once.  So phrases of all lengths
are counted side by side, and most text is never looked at for phrases that
can't be frequent.

Which phrases have reached the threshold is kept in a table of fixed size,
by hash.  Phrases that meet in one entry may be counted without need, but
every count covers the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import pieces, raw_text, span_hashes, window_hashes, word_hashes

THRESHOLD = 30
LONGEST = 4
#: Parts of the corpus that are scanned one after the other.
SHARDS = 4
#: A phrase is dropped if a longer one that contains it has this share of its count, in hundredths.
CONTAINED = 80
TOP = 2000
#: Entries of the table of frequent phrases, as a power of two.
SLOT_BITS = 24
#: Phrases that a task remembers having named, as a power of two.
NAMED_BITS = 20
#: What stands between words (1) and between pieces of text that no phrase crosses (2), by byte.
BREAKS = np.zeros(256, np.uint8)
BREAKS[list(b" \t")] = 1
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Words(NamedTuple):
    """Consecutive words of one language: hash, number of the piece, first and last byte in ``text``.

    The first ``carried`` words were part of the stretch before.
    """

    hashes: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: bytes
    carried: int


def stretches(text: bytes) -> Iterator[Words]:
    """The words of a text, about a million bytes at a time, so that a long text needs no more memory."""
    carried = b""
    for part in pieces(text):
        part, repeated = carried + part, len(carried)
        raw = np.frombuffer(part, np.uint8)
        breaks = BREAKS[raw]
        edges = np.flatnonzero(np.diff(breaks == 0, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        stops = np.cumsum(breaks == 2)
        yield Words(span_hashes(raw.astype(np.uint64) + np.uint64(1), start, end), stops[start], start, end, part, int((start < repeated).sum()))
        last = [*zip(start[1 - LONGEST :].tolist(), end[1 - LONGEST :].tolist(), [*start[1 - LONGEST :][1:].tolist(), -1])]
        carried = b"".join(part[a:b] + (b" " if stops[after] == stops[a] else b"\n") for a, b, after in last)


def phrases(words: Words, width: int, language: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words, and whether it lies in one piece and ends in a new word."""
    hashes = window_hashes(words.hashes, width) ^ language
    last = np.arange(width - 1, width - 1 + len(hashes))
    return hashes, (words.piece[last] == words.piece[: len(hashes)]) & (last >= words.carried)


def by_language(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.uint64, Words]]:
    """The words of all texts; texts end a piece, so those of a language can be read as one."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            salt = word_hashes(b"language:" + lang.encode().replace(b" ", b"_"))[0]
            for words in stretches(b"\n".join(texts).lower()):  # of bytes: A-Z only
                yield lang, salt, words


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shared_table(docs: DataFrame, reached: np.ndarray) -> Broadcast:
    """The table for all tasks; it is mostly zeros, so little is sent."""
    return docs.sparkSession.sparkContext.broadcast(zlib.compress(reached.tobytes(), 1))


def read_table(shared: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(shared.value), np.uint8)


def count_active(shard: DataFrame, step: int, reached: Broadcast, shards: int) -> DataFrame:
    """``phrase`` (its hash), ``width``, the step ``since`` which it is counted, and its count ``n`` in a shard.

    A row of width 0 counts all words of a language.
    ``reached`` has for each entry the step from which its phrases count as
    frequent; 0 stands for never.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = read_table(reached)
        for _, salt, words in by_language(frames):
            frequent = None
            if step < shards:
                yield pd.DataFrame({"phrase": [salt.view(np.int64)], "width": np.int32(0), "since": np.int32(0), "n": len(words.hashes) - words.carried})
            for width in range(1, LONGEST + 1):
                hashes, counts = phrases(words, width, salt)
                if frequent is None:
                    since = np.zeros(len(hashes), np.uint8)
                    counts &= step < shards
                else:
                    parts = frequent[: len(hashes)], frequent[1 : len(hashes) + 1]
                    since = np.maximum(*parts)
                    counts &= (np.minimum(*parts) > 0) & (step < since.astype(int) + shards)
                frequent = table[slots(hashes)]
                found, first, n = np.unique(hashes[counts], return_index=True, return_counts=True)
                if len(found):
                    yield pd.DataFrame({"phrase": found.view(np.int64), "width": np.int32(width), "since": since[counts][first].astype(np.int32), "n": n})

    return shard.mapInPandas(scan, "phrase long, width int, since int, n long")


def name_phrases(shard: DataFrame, wanted: Broadcast) -> DataFrame:
    """``lang`` and ``phrase`` by ``hash`` of what occurs in a shard and has an entry in ``wanted``.

    A language itself goes by the hash that marks its phrases, and has no words.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, named = read_table(wanted), np.zeros(1 << NAMED_BITS, np.uint64)
        columns = {"lang": object, "phrase": object, "hash": "int64"}
        for lang, salt, words in by_language(frames):
            rows = [(lang, "", salt.view(np.int64))]
            for width in range(1, LONGEST + 1):
                hashes, inside = phrases(words, width, salt)
                place = (hashes & np.uint64(len(named) - 1)).astype(np.int64)
                at = np.flatnonzero(inside & (table[slots(hashes)] > 0) & (named[place] != hashes))
                found, first = np.unique(hashes[at], return_index=True)
                named[place[at[first]]] = found
                for hash, i in zip(found.view(np.int64).tolist(), at[first].tolist()):
                    own = zip(words.start[i : i + width].tolist(), words.end[i : i + width].tolist())
                    rows.append((lang, b" ".join(words.text[a:b] for a, b in own).decode("utf-8", "replace"), hash))
            yield pd.DataFrame({name: pd.Series(values, dtype=kind) for (name, kind), values in zip(columns.items(), zip(*rows))})

    return shard.mapInPandas(scan, "lang string, phrase string, hash long")


def entries(found: DataFrame) -> np.ndarray:
    """The entries of the table that the hashes in ``phrase`` fall into.

    They travel as bits: at most one row for every 64 entries of the table.
    """
    word, bit = F.shiftrightunsigned("phrase", 70 - SLOT_BITS), F.shiftrightunsigned("phrase", 64 - SLOT_BITS).bitwiseAND(63)
    rows = found.select(word.alias("word"), bit.cast("int").alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
    bits = np.unpackbits(rows["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    return rows["word"].to_numpy(np.int64)[row] * 64 + bit


def kept(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written to a folder that all executors share."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, shards: int = SHARDS) -> DataFrame:
    """lang, ``phrase`` (space-joined), ``width`` and count ``a`` of phrases that occur ``threshold`` times in a language.

    A row with width 0 and an empty phrase counts all words of the language.
    """
    spark = docs.sparkSession
    shared = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/phrases-{uuid.uuid4()}"
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")
    docs.select(lang, raw_text("text").alias("text"), shard).write.partitionBy("shard").parquet(f"{shared}/texts")
    texts = spark.read.schema("lang string, text binary, shard int").parquet(f"{shared}/texts")

    reached, running, finished = np.zeros(1 << SLOT_BITS, np.uint8), None, []
    step = last = 0
    while step < last + shards:
        table = shared_table(docs, reached)
        found = count_active(texts.where(F.col("shard") == step % shards), step, table, shards)
        totals = (found if running is None else found.unionByName(running)).groupBy("phrase")
        totals = totals.agg(F.min("width").alias("width"), F.min("since").alias("since"), F.sum("n").alias("n"))
        totals = kept(totals, f"{shared}/totals-{step}")
        table.destroy()
        frequent, ended = totals.where(F.col("n") >= threshold), F.col("since") <= step - shards + 1
        finished.append(frequent.where(ended))
        running = totals.where(~ended)
        step += 1
        parts = entries(frequent.where(F.col("width").between(1, LONGEST - 1)))
        new = parts[reached[parts] == 0]
        reached[new] = step
        last = step if len(new) else last

    unnamed = kept(reduce(DataFrame.union, finished), f"{shared}/frequent")
    named = []
    for shard in range(shards):  # most phrases occur in the first shard, so later ones have few left to name
        wanted = np.zeros(1 << SLOT_BITS, np.uint8)
        wanted[entries(unnamed)] = 1
        table = shared_table(docs, wanted)
        names = name_phrases(texts.where(F.col("shard") == shard), table).groupBy("hash").agg(F.min("lang").alias("lang"), F.min("phrase").alias("words"))
        found = kept(unnamed.join(names, F.col("phrase") == F.col("hash"), "left"), f"{shared}/named-{shard}")
        table.destroy()
        named.append(found.where("hash is not null").select("lang", F.col("words").alias("phrase"), "width", F.col("n").alias("a")))
        unnamed = found.where("hash is null").select(*unnamed.columns)
    return reduce(DataFrame.union, named)


def collocations(docs: DataFrame, threshold: int = THRESHOLD, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest
    cut, for which the score 2,000,000 a / (l + r), rounded down, is least
    (ties to the earliest cut), and ``n`` all words of the language.  Words
    lie between blanks; stops and line breaks end a piece of text that no
    phrase crosses; A-Z count as lower case.  Phrases that mostly occur
    inside one longer phrase are left out.  Documents without a language
    count as ``und``, NULL texts as empty, repeated rows each time.
    """
    phrases = frequent_phrases(docs, threshold, shards)
    languages = phrases.where("width = 0").select("lang", F.col("a").alias("n"))
    candidates = phrases.where("width > 1")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, width - 1)")))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - width)"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(38, 0)) + r) as long)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("""explode(flatten(transform(sequence(2, width - 1), size ->
        transform(sequence(0, width - size), at -> array_join(slice(split(phrase, ' '), at + 1, size), ' ')))))""")
    inner = candidates.where("width > 2").select("lang", F.col("a").alias("outer"), spans.alias("phrase"))
    outer = inner.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    apart = F.expr(f"outer is null or cast(outer as decimal(38, 0)) * 100 < cast(a as decimal(38, 0)) * {CONTAINED}")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.join(outer, ["lang", "phrase"], "left").where(apart).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
