select circuitid, name as circuit_name, country, location, alt, lat, lng, circuitref, url
from f1_circuits
