WITH {{gnss_displacement}},
{{insar_normalized}},
{{sensor_features}},
{{fused_displacement}},
{{aligned_frame}}
SELECT * FROM aligned
