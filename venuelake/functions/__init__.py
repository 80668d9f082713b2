"""Column expressions. Each takes columns and returns a column; none shuffles or runs a job."""
