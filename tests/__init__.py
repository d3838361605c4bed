"""Test suite for quarterdeck."""
