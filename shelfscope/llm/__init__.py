"""Operators that turn raw web text into training data: filters, de-duplication, tokens."""
