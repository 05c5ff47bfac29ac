"""Structured Streaming jobs that incrementally update tables and findings as data arrives."""
