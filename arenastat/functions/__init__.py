"""Column expressions: formatting, statistics, windows and name normalisation."""
