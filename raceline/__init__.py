"""Raceline: Spark jobs that turn raw race tables and weather documents into podium predictions."""

__version__ = "0.1.0"
