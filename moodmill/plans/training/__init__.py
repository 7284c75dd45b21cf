"""Jobs that train classifiers."""
