"""Raw file readers and table storage."""
