"""The jobs, each a DataFrame pipeline over the input tables."""
