"""DataFrame -> DataFrame jobs over the catalogue tables."""
