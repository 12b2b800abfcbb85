"""Models trained on reviews and film metadata."""
