select grid, laps, time, number, points, raceid, driverid, position, resultid, statusid,
       fastestlap, milliseconds, positiontext, constructorid, positionorder, fastestlaptime
from f1_sprint_results
