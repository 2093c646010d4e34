"""Feature extraction, per-label classifiers, hyperparameter tuning and model persistence."""
