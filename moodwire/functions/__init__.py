"""Column expressions for text cleaning, sentiment, UTC timestamps, JSON and stemming."""
