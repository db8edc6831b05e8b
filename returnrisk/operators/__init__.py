"""DataFrame-to-DataFrame operators of the return-risk jobs."""
