"""Generic geometry and graph operators on DataFrames, independent of speed limit logic."""
