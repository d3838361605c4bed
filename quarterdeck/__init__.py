"""Quarterly equity research on Spark: explainable stock picks from raw filings, prices and news."""

__version__ = "0.2.0"
