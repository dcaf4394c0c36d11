"""Evaluate production models from their logged predictions."""
