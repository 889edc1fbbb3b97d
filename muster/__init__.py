"""Volunteer-program data on Spark: dated snapshots, one all-time roster, extracts and health checks."""

__version__ = "0.1.0"
