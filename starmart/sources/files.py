"""Flat-file feeds: CSV folders with a header, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.concurrent import run_all
from starmart.operators.relational import literal_rows

# RFC 4180 quoting: a quote inside a quoted field is doubled.  Leading and
# trailing spaces are data (' email' is not 'email'), so they are kept both
# ways; Spark's writer would trim them by default.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, only an empty *unquoted* field is NULL; a quoted empty field
# ("") is the empty string.  The parser marks unquoted empty fields with this
# text, which therefore must not occur as a whole field value.
READ_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    NULL is an empty field; fields holding commas, quotes or line breaks are
    quoted.  Empty input leaves an empty folder (no data file).  Returns the
    rows written, counted during the write.
    """
    rows = Observation(f"csv_rows_{abs(hash(path))}")
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    written = int(rows.get["rows"])
    if written == 0:
        # An empty frame still produces a header-only file; replace it by a
        # write without header, which leaves no data behind.
        df.write.mode("overwrite").options(**{**CSV_OPTIONS, "header": "false"}).csv(path)
    return written


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    Fails fast on a malformed line instead of silently nulling it, and tells
    NULL (an empty field) from the empty string (``""``).  Large files are
    read in parts by many tasks; ``multi_line`` reads quoted fields that span
    lines, for which each file must be read whole.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def export_feeds_csv(spark: SparkSession, feeds: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Write each feed (name -> DataFrame) to ``<output_root>/<name>``.

    The ``_loaded_at`` stamp is not exported.  Returns ``feed, row_count``.
    """
    def export(name: str) -> int:
        df = feeds[name]
        columns = [c for c in df.columns if c != "_loaded_at"]
        return write_csv(df.select(*columns), f"{output_root.rstrip('/')}/{name}")

    written = run_all({name: (lambda n=name: export(n)) for name in feeds})
    report = [(name, written[name]) for name in feeds]
    return literal_rows(spark, report, ("feed", "row_count"), ("string", "bigint"))
