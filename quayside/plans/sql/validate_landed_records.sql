SELECT * FROM landed_faults
