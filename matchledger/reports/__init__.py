"""Reports over the marts and the run log."""
