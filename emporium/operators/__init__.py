"""Reusable warehouse operators: keyed merges, checks, sampling, histories."""
