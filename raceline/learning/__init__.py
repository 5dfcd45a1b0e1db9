"""Podium classifiers: feature vectors, logistic regression, tree ensembles and the hyperparameter grid."""
