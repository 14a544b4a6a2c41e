"""Operators that clean, deduplicate, label and pack text for model training."""
