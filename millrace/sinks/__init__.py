"""Output sinks: CSV and JSON exports, Parquet tables, and the warehouse directory that contains them."""
