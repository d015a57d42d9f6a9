"""Load, validate, profile and split ratings before training."""
