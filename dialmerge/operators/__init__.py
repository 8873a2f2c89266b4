"""DataFrame-to-DataFrame operators of the loader."""
