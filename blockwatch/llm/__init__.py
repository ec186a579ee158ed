"""Training-data operators: tokenising, formatting, deduplicating, filtering and labelling text."""
