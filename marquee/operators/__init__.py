"""DataFrame operators: analytics, recommendation, integrity, joins and sorts."""
