"""Sales analytics on Apache Spark: open orders, customers, offers, outreach and live metrics."""

__version__ = "0.1.0"
