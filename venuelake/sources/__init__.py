"""Data sources and sinks: the versioned catalog, shared storage, databases and the geocoder."""
