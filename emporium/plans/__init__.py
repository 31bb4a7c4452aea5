"""Warehouse models, marts, reports and whole-job plans."""
