"""tidemark: market-data analytics on Spark.

Normalises order books, trades and derivatives feeds, repairs gaps against
exchange archives, aligns streams with as-of joins, computes microstructure
and volatility features, builds labels, searches signal thresholds, trains
and evaluates a trigger model, and reports on trade outcomes and risk across
many series at once.  Every job is a DataFrame plan; see README.md.
"""

__all__ = ["session"]
