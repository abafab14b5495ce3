"""Batch and stream readers with declared schemas."""
