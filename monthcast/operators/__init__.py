"""DataFrame transformations, each of which processes any number of series at once."""
