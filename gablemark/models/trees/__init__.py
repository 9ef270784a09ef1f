"""Random forests and gradient-boosted trees, trained on all rows and stored as Spark ML models."""
