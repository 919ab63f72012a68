"""K-means variants. :mod:`.kmeans` is the main entry point, and :mod:`.iterate` implements the shared loop."""
