"""cardwatch: card-payment risk analytics on Spark.

The package turns raw payment events into clean transaction tables, scores
per-user sliding windows against risk rules, keeps hourly merchant totals and
alert history, reads and writes Parquet archives, and derives operational
metrics from request logs and gauges. Every job is a DataFrame transformation,
so the same rules run on batch tables and on Structured Streaming inputs.

Layout:

* ``functions``  - column expressions (ids, time, money, geometry).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - message frames, Avro records, alert JSON, archives, tables.
* ``streaming``  - Structured Streaming jobs with checkpoints and idempotent sinks.
* ``plans``      - whole jobs that read named tables from a folder.
"""

from cardwatch.config import RiskConfig

__all__ = ["RiskConfig"]
