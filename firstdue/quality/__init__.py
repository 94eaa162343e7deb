"""Data quality checks on the inputs and their impact on screening coverage and accuracy."""
