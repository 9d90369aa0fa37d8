"""Raw feed processing: type casting, cleaning, auditing, date filtering and CSV import/export."""
