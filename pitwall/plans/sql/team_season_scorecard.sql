with races as (
    select raceid, try_cast(year as integer) as season from f1_races
), results as (
    select distinct on (resultid) * from f1_results
), quali as (
    select distinct on (qualifyid) * from f1_qualifying
), race_part as (
    select season, constructorid, count(*) as entries, count(*) filter (where position = '1') as wins,
           count(*) filter (where position in ('1', '2', '3')) as podiums,
           count(*) filter (where position = '\N') as unclassified, sum(points) as race_points,
           count(*) filter (where position = '1' and exists (
               select 1 from quali q where q.position = 1 and q.raceid = r.raceid
                 and q.driverid = r.driverid and q.constructorid = r.constructorid)) as poles_won
    from results r join races using (raceid) group by 1, 2
), sprint_part as (
    select season, constructorid, sum(points) as sprint_points
    from (select distinct on (resultid) * from f1_sprint_results) join races using (raceid) group by 1, 2
), quali_part as (
    select season, constructorid, count(*) filter (where position = 1) as poles
    from quali join races using (raceid) group by 1, 2
), teams as (
    select season, constructorid from race_part
    union select season, constructorid from sprint_part
    union select season, constructorid from quali_part
)
select t.season, t.constructorid, name as team, coalesce(entries, 0) as entries, coalesce(wins, 0) as wins,
       coalesce(podiums, 0) as podiums, coalesce(unclassified, 0) as unclassified,
       coalesce(race_points, 0) as race_points, coalesce(sprint_points, 0) as sprint_points,
       coalesce(poles, 0) as poles, coalesce(poles_won, 0) as poles_won
from teams t
left join race_part r on t.season is not distinct from r.season and t.constructorid = r.constructorid
left join sprint_part s on t.season is not distinct from s.season and t.constructorid = s.constructorid
left join quali_part q on t.season is not distinct from q.season and t.constructorid = q.constructorid
left join f1_constructors c on t.constructorid = c.constructorid
