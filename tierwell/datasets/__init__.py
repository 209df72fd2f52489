"""Declarative configuration for each dataset in the lake."""
