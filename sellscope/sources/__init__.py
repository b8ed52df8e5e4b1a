"""Table sources: Parquet programme tables and spreadsheet deliveries."""
