"""DataFrame-to-DataFrame transformations. Nothing in this package takes a file path."""
