"""Data sources and sinks for ratings, requests and models."""
