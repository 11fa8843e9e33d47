WITH {{insar_normalized}}
SELECT * FROM insar_norm
