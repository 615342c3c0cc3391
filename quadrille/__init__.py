"""PySpark DataFrame jobs for PageRank, least-squares regression, category forecasting and hotspot clustering."""

__version__ = "0.1.0"
