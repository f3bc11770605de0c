"""Readers for libraries, catalogs and feeds, and writers for reports and tables."""
