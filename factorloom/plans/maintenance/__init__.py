"""Inspect, repair, compact and export the model store."""
