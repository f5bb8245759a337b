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
), season_points as (
    select f.season, d.forename || ' ' || d.surname as driver, k.name as team,
           sum(f.points) as points
    from facts f
    join f1_drivers d on f.driverid = d.driverid
    join f1_constructors k on f.constructorid = k.constructorid
    group by 1, 2, 3
), champions as (
    select season, driver, team, cast(round(points, 0) as double) as total_points
    from season_points p
    where points = (select max(points) from season_points q where q.season is not distinct from p.season)
)
select * from champions
where season in (select distinct season from champions where season is not null
                 order by season desc limit 10)
