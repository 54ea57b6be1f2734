"""NumPy and Arrow kernels that process a bounded set of rows within one task. The operators handle partitioning."""
