"""Jobs that read the message log as a table."""
