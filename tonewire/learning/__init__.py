"""Training, persistence and inference for text features and classifiers."""
