"""Whole jobs that read inputs and write tables."""
