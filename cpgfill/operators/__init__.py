"""DataFrame-to-DataFrame operators of the gap-filling jobs."""
