"""Readers for input tables and files, and stores shared across jobs."""
