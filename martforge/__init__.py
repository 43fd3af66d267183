"""martforge: a Spark-native order warehouse.

It lands marketplace order data behind data-quality gates (full refresh or
incremental by watermark), keeps an audit trail and watermark state, cleans
the landing tables into staging views, builds a star schema of four
dimensions and four facts, and checks the result for freshness, uniqueness,
referential integrity and payment reconciliation. Every job is a Spark
DataFrame plan over Parquet.
"""

__version__ = "0.1.0"
