"""Readers for the raw feeds and utilities for writing tables."""
