"""Reusable table operators: profiles, correlations, rates, standardisation and model metrics."""
