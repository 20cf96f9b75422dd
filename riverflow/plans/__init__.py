"""End-to-end jobs: each builds one lazy plan from the input tables of a data folder."""
