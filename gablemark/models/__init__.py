"""Price models: feature preparation, training, selection, persistence and scoring."""
