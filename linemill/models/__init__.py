"""Models trained on the index's term frequencies and on the score table."""
