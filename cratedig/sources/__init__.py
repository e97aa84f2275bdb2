"""Reading catalogue tables and writing / reading the published files."""
