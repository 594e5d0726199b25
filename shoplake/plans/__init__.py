"""Multi-step jobs: the warehouse load, publishing jobs, incremental refresh."""
