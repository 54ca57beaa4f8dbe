"""Text operators for preparing training corpora: cleaning, deduplication, tokenisation and provenance."""
