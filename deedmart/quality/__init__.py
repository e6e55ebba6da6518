"""Data quality: raw source profiling, star schema checks, and audits of the records dropped during cleaning."""
