"""Analytics across the fact tables: absence spells, turnout, workload and organisation."""
