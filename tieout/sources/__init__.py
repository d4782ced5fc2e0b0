"""I/O for exports and results: layouts, spreadsheets, flat files and result locations."""
