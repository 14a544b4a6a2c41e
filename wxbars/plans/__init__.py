"""End-to-end plans: the feature table, reports, model jobs, and the
table-folder entry points that run them."""
