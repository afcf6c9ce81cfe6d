"""Sources: the landing-zone tables, CSV files read under their own headers, input selection."""
