"""Star schema table definitions, their loads and the analytical slice built on top."""
