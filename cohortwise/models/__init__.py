"""Fitting, tuning, scoring and explaining models over DataFrames."""
