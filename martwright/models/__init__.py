"""Prediction, recommendation and clustering models trained on the marketplace tables."""
