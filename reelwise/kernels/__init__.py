"""NumPy kernels that run inside Spark tasks, each on one bounded-size tile of the data."""
