"""Queries and jobs over a data folder of input tables, built from the operators."""
