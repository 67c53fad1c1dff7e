"""Structured Streaming jobs.

Each job reads an input table as a stream, stores its checkpoint alongside its output and returns
the stored result. Rerunning a job with the same ``out_dir`` resumes from the checkpoint.
"""
