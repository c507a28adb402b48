"""Term statistics, feature selection and classification of labelled text on Spark."""

__version__ = "0.1.0"
