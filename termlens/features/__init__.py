"""Fitting, selecting and applying TF-IDF features."""
