"""Police station coverage analysis and location optimization."""
