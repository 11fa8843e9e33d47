WITH {{gnss_displacement}}
SELECT bridge_id, fix_id, timestamp, dx, dy, dz FROM disp
