"""Load audits: changed, dropped and miscounted records, and discrepancies between sources."""
