"""DataFrame-to-DataFrame operators for interaction tables."""
