"""gatehouse: visitor-log and gate-feed analytics on Apache Spark.

The library turns monthly visitor-record files (raw CSV lines or already split
text columns) into a typed visit table and answers questions about it: who
visits most, whom they visit, how late they arrive, how long appointments are
booked for, how large parties are, plus load audits, gate-scan matching,
streaming jobs and graph/statistical analyses.

Every job is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.
"""

__all__ = ["schema"]
