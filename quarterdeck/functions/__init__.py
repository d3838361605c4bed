"""Column expressions for text, numbers, timestamps, URLs, RSS feeds and sentiment."""
