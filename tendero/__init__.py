"""tendero: retail sales and inventory analytics on Spark.

The library turns landed retail data (catalogue fetches, raw product API
responses, sales files and stock counts) into an enriched sales table and the
results a sales team reads every day: revenue, profit, margin, product and
category rankings, low-stock alerts, data-quality checks and report lines.

Every operator is a function from DataFrames to DataFrames built from Spark's
own relational operators, so Catalyst prunes columns, pushes filters into the
Parquet scans and picks join strategies, and the same code runs on a laptop or
a large cluster.  Spark jobs start only in readers, sinks and streams, and
where a small derived table (the per-category totals) is checkpointed and
counted before it is broadcast.
"""

__version__ = "0.1.0"
