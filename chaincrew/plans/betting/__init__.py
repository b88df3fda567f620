"""Betting quotes: line selection, market movement and bet grading."""
