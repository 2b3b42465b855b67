"""The numpy work on one bounded chunk of text, or one tile, inside a task."""
