"""Podium assignment, scoring and comparison for stored forecasts."""
