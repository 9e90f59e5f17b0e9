"""DataFrame-to-DataFrame building blocks: filters, joins, marts, checks, reports."""
