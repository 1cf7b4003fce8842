"""Models trained on the crime files. Each is evaluated on held-out data against a simple baseline."""
