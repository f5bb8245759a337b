select resultid, raceid, driverid, constructorid, statusid, number, grid, position, positiontext, positionorder, points, laps, time, milliseconds, fastestlap, rank, timestamp '2026-03-01 06:00:00' as loaded_at from f1_results
