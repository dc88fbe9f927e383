"""PySpark jobs for a retail star-schema warehouse and its repurchase model."""

__version__ = "0.1.0"
