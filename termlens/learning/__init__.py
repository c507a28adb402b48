"""Training, tuning and applying one-vs-rest linear SVMs."""
