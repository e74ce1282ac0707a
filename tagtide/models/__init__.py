"""Models trained on tag and traffic data."""
