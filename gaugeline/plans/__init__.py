"""Query plan helpers that keep work evenly distributed: skew-safe joins, ranking and checkpoints."""
