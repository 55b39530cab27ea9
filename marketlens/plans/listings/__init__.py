"""Catalogue plans: listings, title resolution and listing-to-inventory SKU matching."""
