"""Raw data ingestion: delivered CSV extracts and the raw table that stores each extract once."""
