"""Brute-force reference implementations of jobs that cannot be expressed in SQL, using the standard library and numpy."""
