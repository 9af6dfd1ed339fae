"""Models trained on message traffic. Each is fitted with a single-pass aggregation and applied with a join."""
