select md5(coalesce(cast(circuitid as varchar), '_dbt_utils_surrogate_key_null_')) as circuit_key,
       name as circuit_name, circuitref, location, country, alt, lat, lng
from f1_circuits
