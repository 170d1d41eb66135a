"""Operators that turn a table of documents into training data, and their queries."""
