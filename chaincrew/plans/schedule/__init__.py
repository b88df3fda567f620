"""Schedule jobs: games, rest days, the enriched game table and its revisions."""
