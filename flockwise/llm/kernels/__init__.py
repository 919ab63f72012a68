"""Kernels that process a single bounded-size block of texts within a task."""
