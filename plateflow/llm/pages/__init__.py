"""Main text extraction and archiving for web pages."""
