"""DataFrame-to-DataFrame transformations. They never modify tables, though some use scratch storage."""
