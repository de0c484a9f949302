"""Jobs that read and update data lake tables. Each is safe to interrupt and rerun."""
