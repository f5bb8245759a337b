select md5(coalesce(cast(q.qualifyid as varchar), '_dbt_utils_surrogate_key_null_')) as qualifying_key,
       md5(coalesce(cast(q.raceid as varchar), '_dbt_utils_surrogate_key_null_')) as race_key,
       md5(coalesce(cast(q.driverid as varchar), '_dbt_utils_surrogate_key_null_')) as driver_key,
       md5(coalesce(cast(q.constructorid as varchar), '_dbt_utils_surrogate_key_null_')) as constructor_key,
       md5(coalesce(cast(ra.circuitid as varchar), '_dbt_utils_surrogate_key_null_')) as circuit_key,
       q.q1, q.q2, q.q3, q.position,
       case when regexp_full_match(trim(ra.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_cast(trim(ra.date) as date) end as race_date
from f1_qualifying q
join f1_races ra on q.raceid = ra.raceid
