"""Data quality checks for source errors, rejected rows and constraint violations."""
