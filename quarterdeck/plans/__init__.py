"""End-to-end batch jobs that chain the operators and write their results."""
