"""Model training, persistence and scoring with Spark."""
