"""File readers: CSV variants, escaped text, JSON forms, partitions and file metadata."""
