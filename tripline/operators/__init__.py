"""DataFrame operators of the trip pipeline: gates, medians, joins, checks."""
