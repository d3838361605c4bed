"""Readers and writers for raw inputs, the headline store and published results."""
