"""Parse published efficiency ratings from stored web pages into the rating history."""
