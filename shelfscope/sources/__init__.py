"""Reading and writing the catalog, raw listing drops and results."""
