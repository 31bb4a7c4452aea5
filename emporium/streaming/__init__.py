"""Keeping raw tables and live aggregates current from streamed change batches."""
