select md5(coalesce(cast(driverid as varchar), '_dbt_utils_surrogate_key_null_')) as driver_key,
       forename, surname, dob, nationality as driver_nationality
from f1_drivers
