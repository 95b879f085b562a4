"""Secrets in texts: known forms, and strings that look randomly drawn.

Three patterns find assigned passwords and keys, cloud access ids and long
hexadecimal strings.  Other long strings are put to a battery of randomness
tests in the alphabet of their likely encoding: even use of the alphabet
(chi-squared), runs above and below its middle, correlation of neighbours,
runs of one kind of character, and the share of vowels.  Ordinary
identifiers, which are made of words, fail them; the level at which a string is
dismissed as ordinary is set for each length class by the Benjamini-Hochberg
rule, so that few of the dismissed strings are truly random, however many
strings the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest alphabet to the widest.
ALPHABETS = {
    "0123456789abcdef": r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$",
    "0123456789ABCDEF": r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$",
    UPPER + "234567": r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$",
    LOWER + DIGITS: r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$",
    UPPER + DIGITS: r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$",
    UPPER + LOWER + DIGITS: r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$",
}
#: Of strings with other marks than letters and digits.
BASE64, URL_SAFE = UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"
FALSE_DISMISSALS = 0.05
#: Lengths from which a new class begins.
LENGTH_CLASSES = (20, 28, 40, 64, 128)
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, pattern: str, kind: str, group: int = 0, length: int = 0) -> Column:
    """Start and end, in characters, of each match, left to right and not overlapping.

    What lies between the matches comes from splitting at them; lengths add
    up to positions.  Matches whose ``group`` is shorter than ``length`` are
    dropped afterwards.
    """
    match = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sized = F.zip_with(match(0), match(group), lambda m, g: F.struct(F.length(m).alias("size"), F.length(g).alias("own")))
    steps = F.zip_with(sized, F.split(text, pattern, -1), lambda m, gap: F.struct(m["size"].alias("size"), m["own"].alias("own"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        at, end = done["end"] + step["gap"], done["end"] + step["gap"] + step["size"]
        span = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(step["own"] >= length, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    # The last step is the text after the last match.
    found = F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), start, add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPAN))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def alphabet(value: Column) -> Column:
    """The letters of the value's likely encoding; NULL without both letters and digits.

    The marks of both kinds of base64 meet where a key follows a path or a
    name; the more frequent ones are the key's.
    """
    plain = (F.when(F.regexp_like(value, F.lit(form)), F.lit(letters)) for letters, form in ALPHABETS.items())
    marked = F.when(F.regexp_count(value, F.lit("[+/]")) > F.regexp_count(value, F.lit("[_-]")), F.lit(BASE64)).otherwise(F.lit(URL_SAFE))
    return F.coalesce(*plain, F.when(F.regexp_like(value, F.lit("^(?=.*[0-9])(?=.*[A-Za-z])(?=.*[+/_-])")), marked))


def by_alphabet(letters: Column, number: Callable[[str], float]) -> Column:
    """A number that depends on the alphabet only."""
    known = dict.fromkeys([*ALPHABETS, BASE64, URL_SAFE])
    return F.coalesce(*(F.when(letters == a, F.lit(number(a))) for a in known))


def kind_shares(letters: str) -> list[float]:
    """The shares of lower-case letters, capitals, digits and marks in an alphabet."""
    kinds = [str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()]
    return [sum(map(kind, letters)) / len(letters) for kind in kinds]


def word_likeness(value: Column, letters: Column) -> tuple[Column, Column]:
    """How far a string is from random ones in the way of words, in standard errors.

    First, how many fewer changes there are between small letters, capitals,
    digits and marks; second, how many more of its letters are vowels.
    """
    power = lambda alphabet, k: sum(share**k for share in kind_shares(alphabet))
    changes = by_alphabet(letters, lambda a: 1 - power(a, 2))
    spread = by_alphabet(letters, lambda a: power(a, 2) * (1 - power(a, 2)) + 2 * (power(a, 3) - power(a, 2) ** 2))
    n = F.length(value) - 1
    runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[+/_-]+")) - 1
    vowels = by_alphabet(letters, lambda a: sum(c in "aeiouAEIOU" for c in a) / sum(map(str.isalpha, a)))
    held, own = F.regexp_count(value, F.lit("[A-Za-z]")), F.regexp_count(value, F.lit("[aeiouAEIOU]"))
    return (n * changes - runs) / F.sqrt(n * spread), (own - held * vowels) / F.sqrt(F.greatest(held, F.lit(1)) * vowels * (1 - vowels))


def randomness(places: Column, size: Column, likeness: Column) -> Column:
    """Probability that letters drawn evenly from an alphabet of ``size`` look this uneven.

    ``places`` are the letters' places in the alphabet, from 0, and
    ``likeness`` the two results of :func:`word_likeness`.  Fisher's method
    joins the five tests.
    """
    n = F.size(places)
    squares = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0.0), lambda total, letter: total + F.pow(
        F.size(places) - F.size(F.array_remove(places, letter)), F.lit(2.0)))
    freedom = size - 1
    cube = F.pow((squares * size / n - n) / freedom, F.lit(1 / 3))
    uneven = upper_tail((cube - 1 + 2 / (9 * freedom)) / F.sqrt(2 / (9 * freedom)))

    centred = F.transform(places, lambda p: p - (size - 1) / 2)
    products = F.zip_with(F.slice(centred, F.lit(1), n - 1), F.slice(centred, F.lit(2), n - 1), lambda a, b: a * b)
    walked = F.aggregate(products, F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("sum")), lambda done, p: F.struct(
        (done["turns"] + F.when(p < 0, 1.0).otherwise(0.0)).alias("turns"), (done["sum"] + p).alias("sum")))
    tested = F.transform(F.array(walked), lambda w: F.struct(
        ((w["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)).alias("runs"),
        (w["sum"] / (F.sqrt(n - 1) * (size * size - 1) / 12)).alias("serial")))
    wordy = upper_tail(likeness["runs"]) * upper_tail(likeness["vowels"])
    p = F.transform(tested, lambda z: uneven * 4 * upper_tail(F.abs(z["runs"])) * upper_tail(F.abs(z["serial"])) * wordy)
    joined = lambda x: F.exp(-x) * (1 + x * (1 + x / 2 * (1 + x / 3 * (1 + x / 4))))
    return F.get(F.transform(F.transform(p, lambda p: -F.ln(F.greatest(p, F.lit(1e-300)))), joined), F.lit(0))


def scanned(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``base`` spans and long strings ``tried`` with their probabilities."""
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    base = F.concat(spans(text, ASSIGN, "assign", 2, ASSIGNED_LENGTH), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    found = row.withColumn("base", F.array_sort(base)).withColumn("long", spans(text, CANDIDATE, "random"))
    # Two uses of a column keep Spark from moving its expression into the function that runs for each element.
    touches_none = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    apart = F.when(F.size("base") == 0, F.col("long")).otherwise(F.filter("long", touches_none))
    length_class = lambda n: sum(F.when(n >= least, 1).otherwise(0) for least in LENGTH_CLASSES)
    # One step per column, so that nothing is worked out again for each letter.
    values = F.transform(apart, lambda s: F.struct(s.alias("span"), F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("value")))
    coded = F.transform("values", lambda v: F.struct(v["span"].alias("span"), v["value"].alias("value"), alphabet(v["value"]).alias("letters")))
    placed = F.transform(F.filter("coded", lambda c: c["letters"].isNotNull()), lambda c: F.struct(
        c["span"].alias("span"), F.length(c["letters"]).alias("size"),
        F.filter(F.transform(
            F.filter(F.split(c["value"], ""), lambda letter: letter != ""), lambda letter: F.position(letter, c["letters"]) - 1
        ), lambda p: p >= 0).alias("places"),
        F.struct(*(z.alias(name) for name, z in zip(("runs", "vowels"), word_likeness(c["value"], c["letters"])))).alias("likeness"),
    ))
    tried = F.transform("placed", lambda c: F.struct(
        c["span"].alias("span"), length_class(F.size(c["places"])).alias("size"), randomness(c["places"], c["size"], c["likeness"]).alias("p")))
    staged = found.withColumn("values", values).withColumn("coded", coded).withColumn("placed", placed)
    return staged.select("row", "base", tried.alias("tried"))


def dismissal_levels(tried: DataFrame) -> dict[int, float]:
    """Per length class, the probability up to which strings are dismissed as ordinary.

    Probabilities are counted in steps of a tenth of a power of ten, so the
    rule runs over at most a few hundred counts, whatever the corpus.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("t.p", F.lit(1e-30)))), F.lit(300))
    # The outer form keeps Spark from scanning every text once more for whether it has any.
    each = tried.select(F.explode_outer("tried").alias("t")).where("t.p is not null")
    counts = each.groupBy(F.col("t.size").alias("size"), step.alias("step")).count()
    below = Window.partitionBy("size").orderBy(F.desc("step"))
    ranked = counts.withColumn("rank", F.sum("count").over(below)).withColumn("all", F.sum("count").over(Window.partitionBy("size")))
    level = F.pow(F.lit(10.0), -F.col("step") / 10)
    passed = ranked.where(level <= FALSE_DISMISSALS * F.col("rank") / F.col("all"))
    return {r["size"]: r["level"] for r in passed.groupBy("size").agg(F.max(level).alias("level")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``base`` spans and all ``spans`` of each text, by start.

    A span has its start and end in characters (end exclusive) and the
    number of its kind in ``KINDS``.  Random strings that touch a known form
    are left to it.  NULL and empty texts have no spans.
    """
    found = scanned(docs)
    levels = F.create_map(*(F.lit(x) for pair in {0: 0.0, **dismissal_levels(found)}.items() for x in pair))
    random = F.filter("tried", lambda t: t["p"] > F.coalesce(F.element_at(levels, t["size"]), F.lit(0.0)))
    added = F.transform(random, lambda t: t["span"])
    return found.select("row", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def listed(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping spans get one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cover(done: Column, span: Column) -> Column:
        gap = F.substring("row.text", done["at"] + 1, span["start"] - done["at"])
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    end = lambda done: F.concat(done["text"], F.substring("row.text", done["at"] + 1, F.length("row.text")))
    text = F.when(F.size("spans") > 0, F.aggregate("spans", start, cover, end)).otherwise(F.col("row.text"))
    columns = [text.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    return find_secrets(docs).select(*columns)
