"""aerolake: airline on-time analytics on Spark.

The package loads yearly flight CSV deliveries and their airport, carrier and
aircraft lookups into typed Parquet tables, stages the flights, joins them into
one wide fact table partitioned by month, and reports delays and cancellations
by time and place.  Every job is a Spark DataFrame plan; Python only assembles
the plan.
"""

__all__ = ["schemas"]
