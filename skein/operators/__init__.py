"""DataFrame-to-DataFrame operators: relational building blocks, windows, graph algorithms."""
