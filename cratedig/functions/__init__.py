"""Column expressions used inside the jobs; all are Spark built-ins."""
