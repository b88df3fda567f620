"""Fitted models of games, plays and teams."""
