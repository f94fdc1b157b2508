"""Incremental and streaming loads of meter readings."""
