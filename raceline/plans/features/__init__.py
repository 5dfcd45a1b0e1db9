"""Feature engineering on race results: joins, forward fills, one-hot encoding, scaling and correlation."""
