"""Batch jobs.

Each job takes a session and the folder of input tables and returns a DataFrame. Jobs that store
tables also take ``out_dir``; without it they write to scratch space that ends with the application.
"""
