"""Reading the platform's tables and landed CSV files."""
