"""End-to-end workflows that read source tables and persist their results."""
