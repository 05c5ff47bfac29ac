"""Data quality checks and analyses of the flight tables, written as DataFrame transformations."""
