"""Whole jobs: the model graph, loading, building, checking and alerting."""
