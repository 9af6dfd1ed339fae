"""Pure-Python, per-message reference implementations of every plan. They share no code with the library."""
