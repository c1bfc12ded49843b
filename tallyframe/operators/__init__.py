"""DataFrame operators. Each takes a DataFrame first, so they can be chained with `transform`."""
