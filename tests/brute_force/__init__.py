"""Slow, pure-Python reference implementations of the jobs, written independently to verify the library's results."""
