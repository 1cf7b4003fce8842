"""Spatial analyses of crime hotspots, repeat locations and neighbourhood income."""
