"""Structured Streaming jobs.

They are called like the batch jobs. Rerunning a job with the same ``output`` resumes from its checkpoint.
"""
