"""Analytical queries over the long table and the staged releases."""
