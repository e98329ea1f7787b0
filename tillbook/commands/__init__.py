"""CLI commands. Each opens the tables specified in its settings and runs one job."""
