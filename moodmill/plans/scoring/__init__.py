"""Jobs that score sentences with stored models."""
