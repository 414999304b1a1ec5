"""Models trained on feed data and dead-letter records."""
