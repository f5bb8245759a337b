with races_ok as (
    select raceid, circuitid, try_cast(year as integer) as season, name as race_name, time, round,
           case when regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(trim(date) as date) end as race_date
    from f1_races
), facts as (
    select r.resultid, r.raceid, r.driverid, r.constructorid, r.statusid, r.grid, r.position,
           r.laps, r.points, ra.circuitid, ra.season, ra.race_date, ra.race_name, ra.time,
           ra.round, s.status
    from f1_results r
    join races_ok ra on r.raceid = ra.raceid
    join f1_status s on r.statusid = s.statusid
    where ra.race_date is not null
      and cast(ra.race_date as timestamp) between timestamp '1900-01-01' and timestamp '9999-12-31'
)
select md5(coalesce(cast(f.resultid as varchar), '_dbt_utils_surrogate_key_null_')) as race_result_key,
       f.grid as starting_grid_position, f.position as finishing_position,
       f.laps as laps_completed, f.points, f.season, f.race_date, f.race_name, f.time, f.round,
       c.name as circuit_name, c.circuitref, c.location, c.country, c.alt, c.lat, c.lng,
       d.forename, d.surname, d.dob, d.nationality as driver_nationality,
       k.name as constructor_name, k.nationality as constructor_nationality,
       f.statusid, f.status
from facts f
join f1_circuits c on f.circuitid = c.circuitid
join f1_drivers d on f.driverid = d.driverid
join f1_constructors k on f.constructorid = k.constructorid
