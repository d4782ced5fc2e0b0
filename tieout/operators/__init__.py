"""Generic DataFrame operators, independent of the export schemas and their column names."""
