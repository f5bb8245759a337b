with results as (
    select distinct on (resultid) driverid, raceid, points as race_points, 0.0 as sprint_points,
           (position = '1')::int as win
    from f1_results
), sprints as (
    select distinct on (resultid) driverid, raceid, 0.0 as race_points, points as sprint_points, 0 as win
    from f1_sprint_results
), totals as (
    select try_cast(year as integer) as season, driverid, sum(race_points)::double as race_points,
           sum(sprint_points)::double as sprint_points, sum(win)::bigint as wins
    from (select * from results union all select * from sprints) join f1_races using (raceid)
    group by 1, 2
)
select season, driverid, forename || ' ' || surname as driver, race_points, sprint_points,
       race_points + sprint_points as total_points, wins,
       cast(rank() over (partition by season order by race_points + sprint_points desc) as integer) as place
from totals left join f1_drivers using (driverid)
