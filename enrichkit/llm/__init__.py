"""Operators for preparing training text: language, quality, copies, leaks, mixing and tokens."""
