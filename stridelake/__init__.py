"""Spark pipelines that turn running telemetry (recorded activities and live points) into fatigue scores and reports."""

__version__ = "0.1.0"
