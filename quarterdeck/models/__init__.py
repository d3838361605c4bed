"""Fitting, tuning, scoring and explaining models for stock ranking and headline analysis."""
