"""Warehouse models: two staging views, the zone dimension, the trip fact and the revenue mart."""
