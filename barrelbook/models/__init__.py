"""Statistical models over the quarterly series."""
