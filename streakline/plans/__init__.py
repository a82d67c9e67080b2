"""Composed jobs: snapshots, the feature store, training tables, models and scores."""
