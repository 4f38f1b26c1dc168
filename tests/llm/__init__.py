"""Tests that compare each corpus operator with a simple single-machine reference implementation."""
