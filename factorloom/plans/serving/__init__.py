"""Predictions and recommendations from a published model."""
