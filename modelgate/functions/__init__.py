"""Column expressions: packed images, CSV events, linear-model predictions, UTC buckets."""
