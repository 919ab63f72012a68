"""NumPy kernels for bounded batches of points, processed in Spark tasks or collected as summaries."""
