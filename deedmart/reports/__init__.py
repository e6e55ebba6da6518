"""Dashboard report tables and additional market analyses."""
