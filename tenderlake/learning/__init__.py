"""Models trained on the notice table."""
