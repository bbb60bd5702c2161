"""tidewatch: ship and aircraft tracks, satellite change detection and their
correlation, as composable PySpark DataFrame and Structured Streaming jobs.

Subpackages
-----------
sources    table schemas, readers, ingestion of raw feed messages, sinks
functions  Column expressions (great-circle distance, rings, ids, bands)
operators  DataFrame -> DataFrame building blocks (tracks, events, rasters, model)
plans      whole jobs that read a folder of tables and return one DataFrame
streaming  the incremental (Structured Streaming) forms of the jobs
"""

__all__ = ["session"]
