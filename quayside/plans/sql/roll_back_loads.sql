SELECT * FROM reconciled_loads WHERE load_time <= TIMESTAMP '2025-07-01'
