"""Readers, writers and file-system helpers."""
