"""Ready-made analyses, one module per subject.

Each module has functions over DataFrames (the analysis itself) and ``run_*``
functions taking ``(spark, source_dir)`` that read the Parquet tables of one folder
and apply them.
"""
