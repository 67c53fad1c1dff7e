"""Output tables and scratch space on a shared file system."""
