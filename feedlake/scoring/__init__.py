"""Sentiment scorers and their evaluation reports."""
