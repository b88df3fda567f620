"""Efficiency metrics from play-by-play, per game and per season."""
