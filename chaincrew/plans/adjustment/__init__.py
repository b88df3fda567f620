"""Opponent adjustment using ridge regression, and jobs that consume the adjusted ratings."""
