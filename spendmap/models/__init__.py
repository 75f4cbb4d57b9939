"""Models trained on purchase data. Both training and scoring run as Spark jobs."""
