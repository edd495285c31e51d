"""Jobs over stored tables: each reads its tables from a base folder and returns a DataFrame."""
