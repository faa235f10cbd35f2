"""Reusable DataFrame operators: numbering, sampling, unpacking, fits."""
