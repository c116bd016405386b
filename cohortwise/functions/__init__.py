"""SQL expression builders and task-side NumPy helpers. None of them trigger Spark actions."""
