"""Spark jobs for a marketing warehouse: tier repair, enrichment, sampling and the consent feed."""

__version__ = "0.1.0"
