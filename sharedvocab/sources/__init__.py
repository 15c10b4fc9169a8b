"""Readers: line tables, document tables, text-file folders and stopword lists."""
