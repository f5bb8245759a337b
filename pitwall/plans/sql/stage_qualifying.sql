select qualifyid, raceid, driverid, constructorid, position, q1, q2, q3
from f1_qualifying
