"""DataFrame -> DataFrame analytics over every series at once."""
