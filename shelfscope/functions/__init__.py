"""Column expressions shared by the jobs: number parsers, search patterns, rounding, words."""
