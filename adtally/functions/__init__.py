"""Column expressions shared by all jobs: time, batch names, metrics and text parsing."""
