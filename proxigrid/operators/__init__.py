"""Operators on point DataFrames: grid tagging, the distance join, neighbor counts, diagnostics and quality checks."""
