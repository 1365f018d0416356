"""Column expressions based on built-in Spark functions, plus NumPy kernels run on executors."""
