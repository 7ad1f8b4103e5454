"""Readers and writers for source tables, lake layers and persisted job state."""
