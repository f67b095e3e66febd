"""Tournament-results analytics on Spark.

Cleans raw player, set and tournament exports into keyed tables, builds labelled
match datasets from joins and win-count filters, and trains, evaluates and serves a
boosted-tree model that predicts which seat wins a set. Everything runs as Spark
DataFrame / SQL / MLlib / Structured Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
