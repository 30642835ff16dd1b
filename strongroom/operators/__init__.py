"""Reusable DataFrame transformations, independent of any specific warehouse."""
