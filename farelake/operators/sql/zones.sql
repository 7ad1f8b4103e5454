SELECT *, ${operators/zone_id} AS zone_id FROM zone_lookup
