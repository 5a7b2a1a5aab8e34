"""Generic DataFrame-to-DataFrame operators. They take column names and chain with `transform`."""
