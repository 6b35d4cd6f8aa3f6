"""DataFrame-to-DataFrame operators of the retention engine."""

SLICE_KEY = ["schema_name", "table_name", "content_date"]
