"""Column expressions: device time parsing, glucose bands and label normalisation."""
