"""Audits, ledger checks, graphs, sketches and models over the lake's data."""
