len([t FOR t IN thresholds IF t > 0 AND t >= total])
