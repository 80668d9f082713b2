"""Storage-agnostic transformations shared across jobs."""
