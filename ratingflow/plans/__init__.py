"""Whole jobs: preparation, training with model reuse, and rank selection."""
