WITH {{gnss_displacement}}
SELECT * FROM gnss_an
