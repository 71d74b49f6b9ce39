"""Structured Streaming jobs. Each resumes from a checkpoint without data loss or duplicates."""
