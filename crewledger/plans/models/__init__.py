"""Machine learning models for absence reasons, no-shows, work patterns and project trends."""
