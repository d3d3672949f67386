"""Tests for deedworks."""
