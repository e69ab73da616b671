"""Reusable DataFrame transformations, composed by ``wiretally.plans``."""
