"""Data quality audits for raw deliveries, history tables and trips."""
