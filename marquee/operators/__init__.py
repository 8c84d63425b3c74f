"""Reusable distributed operators: chain following and dense sequential IDs."""
