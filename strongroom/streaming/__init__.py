"""Structured Streaming jobs that update a warehouse as data arrives."""
