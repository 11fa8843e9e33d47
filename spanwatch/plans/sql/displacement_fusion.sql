WITH {{gnss_displacement}},
{{insar_normalized}},
{{fused_displacement}}
SELECT * FROM fused
