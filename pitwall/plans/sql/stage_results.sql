select grid, laps, rank, time, number, points, raceid, driverid, position, resultid, statusid,
       fastestlap, milliseconds, positiontext, constructorid, positionorder
from f1_results
