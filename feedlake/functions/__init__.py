"""Column expressions shared by all jobs. None of them depends on the session time zone."""
