"""Batch jobs that apply operators to stored tables. Every job is safe to rerun."""
