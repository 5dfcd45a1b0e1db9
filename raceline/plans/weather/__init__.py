"""Fetch weather documents, flatten them and join them to races."""
