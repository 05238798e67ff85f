"""The football preset: jobs over the football source tables and their catalog."""
