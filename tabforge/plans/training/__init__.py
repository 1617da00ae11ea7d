"""Jobs that fit a single model type and score, explain or tune it."""
