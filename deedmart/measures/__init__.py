"""The eleven market measures, with support for arbitrary grouping and filters."""
