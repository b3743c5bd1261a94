"""Spark operators that know nothing about vehicles: keys, dedupe, joins, checks, top-k."""
