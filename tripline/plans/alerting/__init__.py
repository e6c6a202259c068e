"""Alert rules evaluated over a captured topic or over stored history."""
