"""Operators: DataFrame-to-DataFrame steps that compose with ``transform``."""
