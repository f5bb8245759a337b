select url,
       case when regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then try_cast(trim(date) as date) end as race_date,
       name as race_name, time, try_cast(year as integer) as race_year, round, raceid,
       fp1_date, fp1_time, fp2_date, fp2_time, fp3_date, fp3_time, circuitid,
       quali_date, quali_time
from f1_races
