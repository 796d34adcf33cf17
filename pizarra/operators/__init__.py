"""Reusable DataFrame operators: ids, filters, paths, summaries, joins and graphs."""
