"""Readers and writers for logs, archives, models, result tables and intermediate results."""
