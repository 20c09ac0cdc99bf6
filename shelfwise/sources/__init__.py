"""Readers for landed tables, saved page files, paged collections and state."""
