"""Trip data sources: Parquet tables, CSV files, file deliveries and the paginated feed."""
