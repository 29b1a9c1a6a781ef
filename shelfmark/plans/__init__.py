"""Jobs for refreshing candidates, evaluating and assigning categories, and auditing the catalogue."""
