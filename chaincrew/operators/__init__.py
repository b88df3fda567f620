"""Generic distributed operators with no football-specific logic."""
