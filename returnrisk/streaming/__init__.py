"""Structured Streaming jobs: cleaning sales, deduplicating and scoring requests,
hourly request counts and the outcome table kept up to date.

Every job is a function from a streaming DataFrame to a streaming DataFrame,
plus a ``start_*`` helper that writes it with a checkpoint so that a restart
resumes exactly where it stopped.
"""
