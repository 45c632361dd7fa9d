"""stratum: a layered sales warehouse on plain Apache Spark and Parquet.

The package turns raw daily extracts of an order-processing database into
bronze (keyed copies), silver (one cleaned row per key), gold (monthly,
customer and product aggregates), type-2 history and a star schema, plus the
data checks and table layout jobs that keep those tables healthy.

Every job is a function from DataFrames (or paths) to DataFrames, so Catalyst
plans the whole chain and the caller decides what is stored.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
