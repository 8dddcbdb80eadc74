"""tidewater: Spark jobs for a small shop's data platform.

The shop keeps customers, products and orders. Its data arrives three ways:
CSV exports landed for loading, change-capture messages from the order
database delivered through a message broker, and raw order exports that are
cleaned into a silver lake table. This package turns those inputs into lake
tables, quality reports and a trained order-total model, using DataFrames,
Spark SQL, Structured Streaming and MLlib only.

Layout:

- ``sources``: readers and writers (tables, landed CSV lines, change streams,
  lake folders, JDBC tables).
- ``functions``: column expressions shared by many jobs (number parsing,
  change-envelope decoding, split hashing).
- ``operators``: DataFrame-to-DataFrame building blocks (silver cleaning,
  quality rules, change-log state, order analytics, regression, generators).
- ``streaming``: Structured Streaming jobs (image landing, fan-out, upsert,
  de-duplicated landing, hourly counts).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``, plus a
  command line in ``plans.jobs``.
"""

__version__ = "0.1.0"
