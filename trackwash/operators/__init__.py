"""DataFrame operators of the cleansing jobs."""
