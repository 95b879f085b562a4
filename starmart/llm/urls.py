"""Allow and block rules for web addresses, by a sorted sweep.

A rule names a host, with all its subdomains, and the start of a path.
With a host's labels in reverse order, a host and its subdomains are one
interval of the sort order, and the intervals of all rules are nested or
apart.  Rules and addresses are sorted together.  The sweep keeps a stack of
the rules that are open: for each number of labels, the last rule host that
it passed.  Rules are a table, moved only to the sites that they may concern.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.relational import broadcast_if_small, literal_rows


class Rule(NamedTuple):
    """``verdict`` for addresses on ``host`` or below whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """A short list of rules as a table."""
    return literal_rows(spark, rules, Rule._fields)


def reversed_host(host: str) -> Column:
    """``a.example.com`` as ``com.example.a.``: what lies below a host starts with its key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def site(key: str) -> Column:
    """The last two labels of a host, of its reversed key."""
    return F.substring_index(key, ".", 2)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, the ``rule`` that decides and the ``verdict``, one row per page.

    ``rules`` has the columns of :class:`Rule`, hosts in lower case; by
    default it is :data:`RULES`.  The longest fitting rule wins, of equally
    long ones that of the longer host; a rule given with both verdicts
    allows.  Without a fitting rule, ``rule`` is NULL and the verdict is
    ``otherwise``.  NULL or malformed addresses have an empty host and path
    and fit no rule.

    A site with many pages is dealt out over several tasks.  The path rules
    of one host travel together.
    """
    spark = pages.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rules = rule_table(spark, RULES) if rules is None else rules
    hosts = (
        rules.where("host <> '' and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
        .groupBy("host").agg(F.collect_list(F.struct("path", "verdict")).alias("paths"))
        .select(reversed_host("host").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.struct("host", "paths").alias("rules"))
    )
    depth = hosts.agg(F.max("labels")).first()[0] or 1

    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", reversed_host("host")).withColumn("site", site("key"))
    sites = addresses.groupBy("site").agg(F.count("*").alias("pages"))
    mean = max(pages.count() / tasks, 1.0)
    # Sites with more pages than the mean task: fewer than there are tasks.
    busy = F.broadcast(sites.where(F.col("pages") > mean).select("site", F.ceil(F.col("pages") / mean).cast("int").alias("shares")))
    shares = F.coalesce("shares", F.lit(1))

    # A rule for a top-level domain concerns every site below it; any other rule concerns one site.
    top = broadcast_if_small(hosts.where("labels = 1"))
    below = sites.select("site", F.concat(F.substring_index("site", ".", 1), F.lit(".")).alias("key")).join(top, "key")
    own = hosts.where("labels > 1").withColumn("site", site("key"))
    marks = below.unionByName(own).join(busy, "site", "left").select(
        "site", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), "key", "labels", "rules"
    )
    dealt = addresses.join(busy, "site", "left").select(
        "site", F.pmod(F.xxhash64("page_id", "path"), shares).cast("int").alias("share"), "key", F.struct("page_id", "host", "path").alias("page")
    )
    sweep = Window.partitionBy("site", "share").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = lambda labels: F.last(F.when(F.col("labels") == labels, F.struct("key", "rules")), ignorenulls=True).over(sweep)
    swept = marks.unionByName(dealt, allowMissingColumns=True).select("key", "page", F.array(*(opened(n) for n in range(1, depth + 1))).alias("stack"))

    around = F.filter("stack", lambda entry: F.col("key").startswith(entry["key"]))
    fitting = lambda entry: F.transform(
        F.filter(entry["rules"]["paths"], lambda rule: F.col("page.path").startswith(rule["path"])),
        lambda rule: F.struct(
            (F.length(entry["rules"]["host"]) + F.length(rule["path"])).alias("length"), F.length(entry["rules"]["host"]).alias("host_length"),
            F.concat(entry["rules"]["host"], rule["path"]).alias("rule"), rule["verdict"].alias("verdict"),
        ),
    )
    best = F.array_max(F.flatten(F.transform(around, fitting)))
    return swept.where("page is not null").select("page.*", best.alias("best")).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
