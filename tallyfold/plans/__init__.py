"""Whole jobs: read inputs, run operators, write results safely."""
