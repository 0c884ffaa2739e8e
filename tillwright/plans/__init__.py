"""Whole jobs composed from the operators, and their runnable entry points."""
