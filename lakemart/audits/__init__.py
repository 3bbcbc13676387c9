"""Data quality audits for records that permissive loading would silently change or drop."""
