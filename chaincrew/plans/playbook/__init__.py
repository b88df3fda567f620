"""Drive, play-calling and rusher analytics."""
