SELECT line_id, attribute::INT - 1 AS position, text AS field FROM texts WHERE dump = 'pairs'
