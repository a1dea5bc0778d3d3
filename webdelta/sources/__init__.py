"""Declared schemas, readers and writers for counter exports and metric tables."""
