"""Warehouse models (pure DataFrame functions) and the jobs that read, build, write and check them."""
