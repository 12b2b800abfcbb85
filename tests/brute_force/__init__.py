"""Row-by-row reference implementations of the jobs in plain Python, sharing no code with the library."""
