"""Data sources and storage: input tables, scratch space and the lake's layers."""
