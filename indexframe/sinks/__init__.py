"""Writers for CSV tables, wide reports, and tables that support batch upserts."""
