"""reelsight: engagement analytics for short-video viewing events on Apache Spark.

The library turns a fact table of viewing behaviours (one viewer watches, likes
or forwards one video) into a cleaned, partitioned warehouse, user profiles,
dashboard metrics, a collaborative-filtering model with category-diverse
feeds, and live counters fed by a behaviour topic.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per result.  Modules:

- ``reelsight.functions``: column expressions shared by the operators
  (time-text parsing, payload decoding, half-up rounding, greatest-row keys).
- ``reelsight.sources``: scans and sinks (raw files, the raw and clean
  warehouse layers, delimited text, relational tables, serving snapshots).
- ``reelsight.operators``: cleaning, dashboard metrics, rankings,
  recommendation and approximate sketches.
- ``reelsight.streaming``: topic ingestion and replay-safe live counters.
- ``reelsight.plans``: end-to-end jobs composed from the above.
- ``reelsight.entrypoints``: one function per named result, reading the
  tables it needs from a folder of Parquet tables.
"""

__version__ = "0.1.0"
