select dob, url, code, number, surname, driverid, forename, driverref,
       nationality as driver_nationality
from f1_drivers
