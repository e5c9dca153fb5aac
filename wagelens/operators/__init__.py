"""DataFrame transformations, independent of input folders and output tables."""
