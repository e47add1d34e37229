"""PySpark analytics for citation graphs that grow over time."""

__version__ = "0.1.0"
