"""Clustering quality metrics: the exact silhouette, silhouette estimates and alternative metrics."""
