"""Reference implementations of every job in plain Python, independent of the library code."""
