"""Vectorized kernels that the operators run on a single batch or shard. None depends on Spark."""
