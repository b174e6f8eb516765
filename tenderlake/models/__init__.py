"""Text models that classify notices by business segment."""
