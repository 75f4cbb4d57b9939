"""Column expressions using Spark built-ins. They work in batch and streaming and never raise."""
