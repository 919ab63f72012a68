"""Exact distance joins between tables of any size, and the operators built on them."""
