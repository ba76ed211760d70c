"""Statistical models: expected runs, win probability, ratings and confidence intervals."""
