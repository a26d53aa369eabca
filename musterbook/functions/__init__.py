"""Column expressions. All are built from Spark functions and never raise on bad data."""
