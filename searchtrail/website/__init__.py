"""The website's business rules for search history and accounts, implemented as batch operations."""
