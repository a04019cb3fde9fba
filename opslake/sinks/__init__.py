"""Idempotent writers that can be retried after a failure without duplicate or partial output."""
