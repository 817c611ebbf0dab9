"""Rank job applicants with a hiring model, and monitor that model, on Apache Spark."""

__version__ = "0.1.0"
