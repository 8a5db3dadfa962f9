"""The expected heart rate model: features, training, evaluation and releases."""
