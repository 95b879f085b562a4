"""One job per operator: from a folder of Parquet tables to a result.

The jobs apply the operators to whole tables and reduce long outputs, such
as token ids, to digests that can be compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import ann, bpe, knn, licenses, merkle, packing, phrases, quality, repeats, secrets, sections, simhash, urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return knn.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    judged = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "repeats.n_words", "repeats.n_removed", "repeats.kept_sha256")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known forms and where they are."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "row.doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.listed("base"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.check_round_trip(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.judge_documents(table(spark, folder, "documents"))


def tokens_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return sections.count_by_section(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    return urls.judge_urls(table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), with_ids=False)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the hash trees, and whether a copy with changed texts still proves true.

    In the copy, a fifth of the texts have their capitals in lower case.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    proven = merkle.build_manifest(table(spark, folder, "documents"), F.when(changed, lower).otherwise(F.col("text")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = proven.withColumn("folded_root", merkle.folded(F.col("received_leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest others of every twentieth embedding, found by one-bit codes."""
    return ann.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(table(spark, folder, "documents"))
