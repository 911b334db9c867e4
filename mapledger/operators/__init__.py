"""Reusable DataFrame operators: intake checks, roster validation, point sets,
spatial join, windows, top-k, connected components and sketches."""
