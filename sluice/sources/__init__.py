"""Reading landed data into bronze tables, and table storage."""
