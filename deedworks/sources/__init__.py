"""Utilities for reading inputs with explicit schemas and writing tables safely."""
