"""Training podium classifiers and publishing their predictions."""
