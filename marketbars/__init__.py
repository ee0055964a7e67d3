"""marketbars: daily stock-market bars on Spark.

Cleans landed vendor quotes into open/high/low/close/volume bars, stores them as
partitioned Parquet tables, derives per-symbol indicators with window functions,
keeps them current as files land (Structured Streaming), and answers coverage,
volume, performance and data-quality questions, all with DataFrame and Spark SQL
built-ins.
"""

__version__ = "0.1.0"
