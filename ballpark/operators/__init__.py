"""DataFrame-to-DataFrame operators: manifest, table builders, checks, relational helpers."""
