SELECT table_name, row_key, faults FROM star_faults WHERE len(faults) > 0
