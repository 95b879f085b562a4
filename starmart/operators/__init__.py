"""Reusable DataFrame operators: relational building blocks and data quality."""
