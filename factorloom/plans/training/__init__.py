"""Fit, tune and publish models."""
