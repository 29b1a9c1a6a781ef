"""Reusable DataFrame transformations that refer to columns by the role names in :mod:`shelfmark.taxonomy`."""
