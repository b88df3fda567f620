"""College-football analytics on Spark: from raw feeds to model-ready tables."""

__version__ = "0.1.0"
