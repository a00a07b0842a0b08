"""Column expressions for tokenization, line formats, scoring and timestamps, using only built-in Spark functions."""
