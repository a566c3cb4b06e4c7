"""Declared schemas, validated table reads and file input and output."""
