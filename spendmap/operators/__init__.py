"""DataFrame-to-DataFrame transformations. I/O belongs in ``spendmap.sources``."""
