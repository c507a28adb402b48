"""Jobs that update tables incrementally as reviews and predictions arrive."""
