SELECT * FROM state_history WHERE squawk IN ('7700', '7600', '7500')
