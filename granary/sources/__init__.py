"""Readers for object stores, listings, notifications and table exports."""
