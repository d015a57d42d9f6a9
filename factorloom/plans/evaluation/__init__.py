"""Evaluate published models on later ratings and compare model versions."""
