"""Data sources and storage: files, databases and versioned tables."""
