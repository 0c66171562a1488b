"""Reusable DataFrame operators for cleaning, sampling, statistics, transforms and evaluation."""
