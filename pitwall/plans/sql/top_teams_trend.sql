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
), windowed as (
    select f.season, k.name as team, sum(f.points) as total_points
    from facts f join f1_constructors k on f.constructorid = k.constructorid
    where f.season > (select max(season) from facts) - 50
    group by 1, 2
), chosen as (
    select team from windowed group by team
    order by sum(total_points) desc, team asc nulls last limit 5
)
select season, team, total_points from windowed where team in (select team from chosen)
