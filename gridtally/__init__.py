"""Settlement analytics for electricity market publications, on PySpark."""

__version__ = "0.1.0"
