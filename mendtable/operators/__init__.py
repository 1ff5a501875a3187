"""Reusable DataFrame operators: profiling, distributions, imputation, models, search."""
