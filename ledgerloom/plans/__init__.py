"""Whole jobs over a dataset root: stages, publishing, reports and maintenance."""
