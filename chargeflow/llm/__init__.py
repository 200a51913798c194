"""Training-data operators: cleaning, deduplication, search, mixing and tokenising of text."""
