"""Generic relational operators over DataFrames: filters, joins, aggregates, windows, layout."""
