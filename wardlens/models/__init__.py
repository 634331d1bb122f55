"""Models that are fitted by Spark jobs and stored as tables."""
