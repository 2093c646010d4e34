"""Tests for the aidsift library."""
