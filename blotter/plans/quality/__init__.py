"""Data quality checks and cleaning jobs for the crime files."""
