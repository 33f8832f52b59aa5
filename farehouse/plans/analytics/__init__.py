"""Reports on the trip fact table and the revenue mart.

Each report aggregates trips before computing window functions and shares, so the input to those
steps is bounded by the number of zones and calendar periods.
"""
