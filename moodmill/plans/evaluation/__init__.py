"""Jobs that evaluate model outputs logged by previous runs."""
