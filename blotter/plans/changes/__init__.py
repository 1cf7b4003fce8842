"""Batch jobs on the change feed of new, amended and withdrawn reports, including late and duplicate events."""
