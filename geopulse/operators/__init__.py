"""DataFrame -> DataFrame operators: Silver, Gold, reports, data tests, change capture."""
