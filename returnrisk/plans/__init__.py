"""Composite jobs and the named reports built from the operators."""
