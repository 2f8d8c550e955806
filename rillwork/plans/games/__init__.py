"""Players, games and scores: leaderboards, player tables and windowed activity."""
