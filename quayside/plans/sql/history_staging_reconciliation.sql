SELECT * FROM reconciled_loads
