"""Reading and writing the stored tables, and fetching feed pages."""
