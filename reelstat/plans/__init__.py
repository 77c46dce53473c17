"""Named jobs over a folder of ratings tables, sharing written intermediate tables."""
