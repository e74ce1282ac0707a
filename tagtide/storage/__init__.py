"""Output directories and tables that remain readable after an interrupted write."""
