"""Data model layers as lazy DataFrames: core, facts, dimensions, checks and measures."""
