"""Hospital quality analytics on Spark: from raw exports to a star schema, queries and analyses."""

__version__ = "0.1.0"
