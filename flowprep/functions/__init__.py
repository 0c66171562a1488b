"""Shared column expressions for labels, numeric values and feature arrays."""
