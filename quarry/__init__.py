"""quarry: analytics over large tables, written as Spark DataFrame plans.

Layers:

* ``quarry.sources``   -- reading files and tables, storing named results, merges.
* ``quarry.functions`` -- column-level helpers (money, dates, record text, labels).
* ``quarry.operators`` -- DataFrame -> DataFrame building blocks (joins, statistics,
  windows, reshaping, classification and its metrics).
* ``quarry.plans``     -- the ready-made analyses, one module per subject.
* ``quarry.streaming`` -- incremental ingestion with checkpoints.
"""

__version__ = "0.1.0"
