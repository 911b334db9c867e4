"""Column expressions: tags, dates, geometry, tiles and WKB.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation with no Python worker involved.
"""
