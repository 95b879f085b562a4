"""starmart: an online shop's star-schema warehouse built as Spark jobs.

Raw extracts (customers, products, orders, order lines), two flat-file feeds
(clickstream and marketing spend) and landed exchange-rate documents are
staged, converted through a forward-filled daily rate table and modelled
into dimensions and facts.  Data-quality checks, freshness monitoring,
diagnostics and reports run on the same DataFrames.

Layout:

* ``starmart.functions`` -- Column helpers (keys, title case, date keys...).
* ``starmart.sources``   -- readers with declared schemas, rate-document
  parsing, landing, CSV and JDBC sinks.
* ``starmart.operators`` -- reusable relational operators (calendar spine,
  forward fill, currency conversion, size-checked broadcast) and the
  data-quality engine.
* ``starmart.plans``     -- the staging, intermediate and mart models, the
  declared check suite, diagnostics, reports and the full warehouse build.
* ``starmart.streaming`` -- Structured Streaming versions of the clickstream
  landing, the web-event fact, hourly counts and order-line enrichment.
* ``starmart.jobs``      -- one ``(spark, folder) -> DataFrame`` entry point
  per named job, reading the raw tables stored as Parquet in ``folder``.
"""

__version__ = "0.1.0"
