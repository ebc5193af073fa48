"""Output sinks: CSV reports, the run log and tables that support safe reruns."""
