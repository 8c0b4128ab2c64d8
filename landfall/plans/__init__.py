"""Plan which files to load, skip or archive, without applying any changes."""
