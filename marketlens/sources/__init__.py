"""Readers, cleaners and writers for the stored tables."""
