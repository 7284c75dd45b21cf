"""Multi-stage jobs that produce models and reports from files or topics."""
