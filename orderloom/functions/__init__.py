"""Column expressions shared by the batch jobs, streaming jobs and reports."""
