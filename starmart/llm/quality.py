"""Quality rules for documents and for the hosts that they come from.

Each document is measured and judged by itself.  Failures of each rule are
then counted per host and the rates shrunk towards the corpus with a beta
prior fitted to all hosts, so that a host with few documents isn't condemned
for one of them.  A host that very often breaks a rule loses its other
documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import stored
from starmart.llm.text import SPACE, SPACES

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Rules that a document can break by itself: too few words, and too many repeated ones.
RULES = 2
#: A host is rejected if this share of its documents is expected to fail.
MAX_HOST_RATE = 0.9
#: Documents that the prior counts for at most, so that alike hosts keep their own evidence.
MAX_PRIOR = 100.0
#: Parts into which every host's documents are dealt when they meet its verdict.
HOST_PARTS = 64


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and a struct ``measures``: counts and the document's own verdict.

    ``n_repeat_words`` counts the words in three-word windows that occur
    more than once in the text.  Window hashes are sorted together with their
    positions, so equal windows are neighbours.  NULL text has no words.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = row.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+")))
    split = split.withColumn("n_words", F.size("words"))
    keys = F.expr("""
        case when n_words < 4 then cast(array() as array<struct<hash:bigint,at:bigint>>) else sort_array(transform(sequence(0, n_words - 3), i ->
            named_struct('hash', xxhash64(words[i], words[i + 1], words[i + 2]), 'at', cast(i as bigint)))) end""")
    # Positions of the windows whose neighbour in the sort order has the same hash.
    starts = F.expr("""
        sort_array(transform(filter(keys, (k, j) ->
            (j > 0 and k.hash = keys[greatest(j - 1, 0)].hash) or
            (j < size(keys) - 1 and k.hash = keys[least(j + 1, size(keys) - 1)].hash)),
            k -> k.at))""")
    covered = F.expr("aggregate(starts, named_struct('n', 0L, 'end', 0L), (a, s) -> "
                     "named_struct('n', a.n + s + 3 - greatest(a.end, s), 'end', s + 3), a -> a.n)")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = split.withColumn("keys", keys).withColumn("starts", starts).withColumn("lines", lines)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("repeated") > MAX_REPEATED_SHARE * F.col("n_words"))
    counted = counted.select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("repeated"),
    )
    measures = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("repeated").alias("n_repeat_words"), failed.alias("base_failed"))
    return counted.select("row", measures.alias("measures"))


def broken_rules(measures: str = "measures") -> Column:
    """Whether a document breaks each rule, in a fixed order."""
    n_words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return F.array(n_words < MIN_WORDS, repeated > MAX_REPEATED_SHARE * n_words)


def rejected_hosts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The ``host`` names whose shrunk failure rate is above ``max_rate`` for any rule.

    ``failures`` has ``host`` and ``broken``, a flag for each rule, per
    document.  A rule's prior has the corpus rate as its mean.  Its weight
    follows from how much more the hosts' rates differ than they would by
    chance, hosts counting by their documents; where they don't, the weight
    is the greatest.  Documents without a host belong to no host.
    """
    counts = [F.count_if(F.get("broken", F.lit(rule))) for rule in range(RULES)]
    hosts = failures.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.array(*counts).alias("bad"))
    hosts = hosts.select("host", "n", F.posexplode("bad").alias("rule", "bad"))
    corpus = hosts.groupBy("rule").agg(
        F.count("*").alias("hosts"), F.sum(F.col("n").cast("double")).alias("docs"), F.sum(F.col("bad").cast("double")).alias("all_bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("n").cast("double")).alias("sizes"),
    ).withColumn("mean", F.col("all_bad") / F.col("docs"))
    chance = F.col("mean") * (1 - F.col("mean"))
    excess = F.col("squares") - F.col("docs") * F.col("mean") * F.col("mean") - (F.col("hosts") - 1) * chance
    spread = F.greatest(F.try_divide(excess, F.col("docs") - F.col("sizes") / F.col("docs")), F.lit(1e-9))
    prior = corpus.select("rule", "mean", F.least(F.lit(MAX_PRIOR), F.greatest(F.lit(1.0), chance / spread - 1)).alias("weight"))
    rate = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(prior), "rule").where(rate > max_rate).select("host").distinct()  # one prior per rule


def in_parts(hosts: DataFrame) -> DataFrame:
    """Each host once for every part of its documents, so that a large host is no single task."""
    return hosts.withColumn("host_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and ``kept`` for every document."""
    judged = stored(measured(docs.select("doc_id", "text", "source")).select("row.doc_id", "row.source", "measures"))
    hosts = rejected_hosts(judged.select(F.col("source").alias("host"), broken_rules().alias("broken")))
    verdict = ~F.col("measures.base_failed") & F.col("host").isNull()
    dealt, hosts = judged.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(HOST_PARTS))), in_parts(hosts)
    own_host = (dealt["source"] == hosts["host"]) & (dealt["part"] == hosts["host_part"])
    return dealt.join(hosts, own_host, "left").select("doc_id", "measures.*", verdict.alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass their own rules and come from no rejected host, unchanged.

    Texts are measured once for the hosts and once for the choice, which
    costs less than moving them.
    """
    failures = measured(docs).select(F.col("row.source").alias("host"), broken_rules().alias("broken"))
    # A condition on the row number can't move below the measures, which would work them out twice.
    numbered = measured(docs).withColumn("number", F.monotonically_increasing_id())
    good = numbered.where("number >= 0 and not measures.base_failed")
    hosts = in_parts(rejected_hosts(failures))
    own_host = (good["row.source"] == hosts["host"]) & (F.pmod(good["number"], F.lit(HOST_PARTS)) == hosts["host_part"])
    return good.join(hosts, own_host, "left_anti").select("row.*")
