"""Batch jobs that combine operators and sources into pipelines from saved pages to warehouse."""
