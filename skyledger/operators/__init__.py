"""DataFrame transformations for use with ``DataFrame.transform``."""
