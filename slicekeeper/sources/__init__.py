"""Sources: metadata and payload tables, archive storage listings and archive files."""
