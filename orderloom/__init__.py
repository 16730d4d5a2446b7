"""Marketplace order and shipment-tracking data jobs on Apache Spark."""

__version__ = "0.1.0"
