"""Reading and writing files: the CSV dialect, the landing area, exports and snapshots."""
