"""Domain-specific jobs composed from the operators. They take DataFrames, directories and rules as input."""
