"""Sources: the landed envelope tables, rule tables, landing files and API pulls."""
