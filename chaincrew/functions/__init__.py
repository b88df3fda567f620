"""Shared column expressions for football, betting and parsing rules."""
