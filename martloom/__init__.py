"""Marketing analytics on Spark: builds customer and campaign marts from change feeds and ad APIs."""

__version__ = "0.1.0"
