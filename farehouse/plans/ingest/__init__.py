"""Ingestion jobs that clean delivered files and load and maintain the trip history tables."""
