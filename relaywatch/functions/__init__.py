"""Column expressions and user functions shared by the jobs."""
