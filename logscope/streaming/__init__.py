"""Continuous ingestion and continuously maintained log aggregates."""
