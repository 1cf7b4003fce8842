"""Crime trends over time and by category."""
