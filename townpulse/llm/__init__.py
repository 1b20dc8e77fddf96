"""Training-data preparation: cleaning, deduplicating, scoring, mixing and packing text corpora."""
