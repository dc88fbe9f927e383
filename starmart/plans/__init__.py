"""Pipeline orchestration, from reading the source tables to publishing the best model."""
