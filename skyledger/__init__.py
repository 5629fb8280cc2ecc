"""Air-traffic analytics on PySpark: from raw polls of aircraft reports to rankings and tracks."""

__version__ = "0.1.0"
