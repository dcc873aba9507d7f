"""Operators for training corpora: filters, deduplication, scans, tokens and shards
of text documents.  The rest of the library does not depend on this package."""
