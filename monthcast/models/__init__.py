"""Regression models: scoring, training, refitting and inspection."""
