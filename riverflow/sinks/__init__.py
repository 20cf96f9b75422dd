"""Writers for level tables, reports and publishable products."""
