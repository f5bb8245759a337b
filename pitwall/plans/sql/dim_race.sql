select md5(coalesce(cast(raceid as varchar), '_dbt_utils_surrogate_key_null_')) as race_key,
       name as race_name,
       case when regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_cast(trim(date) as date) end as race_date,
       time, try_cast(year as integer) as race_year, round
from f1_races
