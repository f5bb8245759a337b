with races_ok as (
    select raceid, circuitid, try_cast(year as integer) as season,
           case when regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(trim(date) as date) end as race_date
    from f1_races
)
select md5(coalesce(cast(r.resultid as varchar), '_dbt_utils_surrogate_key_null_')) as race_result_key,
       md5(coalesce(cast(r.raceid as varchar), '_dbt_utils_surrogate_key_null_')) as race_key,
       md5(coalesce(cast(r.driverid as varchar), '_dbt_utils_surrogate_key_null_')) as driver_key,
       md5(coalesce(cast(r.constructorid as varchar), '_dbt_utils_surrogate_key_null_')) as constructor_key,
       md5(coalesce(cast(ra.circuitid as varchar), '_dbt_utils_surrogate_key_null_')) as circuit_key,
       md5(coalesce(cast(r.statusid as varchar), '_dbt_utils_surrogate_key_null_')) as status_key,
       r.grid as starting_grid_position, r.position as finishing_position,
       r.laps as laps_completed, r.points, ra.season, ra.race_date
from f1_results r
join races_ok ra on r.raceid = ra.raceid
join f1_status s on r.statusid = s.statusid
where ra.race_date is not null
  and cast(ra.race_date as timestamp) between timestamp '1900-01-01' and timestamp '9999-12-31'
