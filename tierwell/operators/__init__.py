"""Dataset-agnostic DataFrame transformations."""
