"""Skew-resistant DataFrame operators for data in which one key holds a large fraction of the rows."""
