"""The marketing partner consent feed, its history, and consent reports."""
