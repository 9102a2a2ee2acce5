"""Analyses of a fleet's captures and history tables."""
