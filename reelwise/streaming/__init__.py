"""Structured Streaming jobs.

Each job processes the files currently available in ``data_dir``, stops, and returns the persisted
result. Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""
