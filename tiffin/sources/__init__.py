"""Reading and writing the marketplace tables and the raw order feed."""
