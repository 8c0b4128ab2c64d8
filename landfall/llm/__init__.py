"""Turn loaded documents into training data for language models: filter, deduplicate, mix and tokenize them."""
