select md5(coalesce(cast(s.resultid as varchar), '_dbt_utils_surrogate_key_null_')) as sprint_result_key,
       md5(coalesce(cast(s.raceid as varchar), '_dbt_utils_surrogate_key_null_')) as race_key,
       md5(coalesce(cast(s.driverid as varchar), '_dbt_utils_surrogate_key_null_')) as driver_key,
       md5(coalesce(cast(s.constructorid as varchar), '_dbt_utils_surrogate_key_null_')) as constructor_key,
       md5(coalesce(cast(ra.circuitid as varchar), '_dbt_utils_surrogate_key_null_')) as circuit_key,
       md5(coalesce(cast(s.statusid as varchar), '_dbt_utils_surrogate_key_null_')) as status_key,
       s.fastestlap, s.fastestlaptime, s.positionorder
from f1_sprint_results s
join f1_races ra on s.raceid = ra.raceid
