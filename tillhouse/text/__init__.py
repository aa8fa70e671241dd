"""Word counts, tokenization and line filters for free text."""
