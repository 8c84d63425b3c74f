"""Preparation of training text: deduplication, scans, mixing and tokens."""
