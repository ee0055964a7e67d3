"""DataFrame-to-DataFrame operators; they compose with `DataFrame.transform`."""
