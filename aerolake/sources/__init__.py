"""Readers: warehouse tables, the dataset manifest and delivered flight files."""
