"""Transform fetched API responses into changes to the raw tables."""
