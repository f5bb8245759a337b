with results as (
    select distinct on (resultid) driverid, raceid, points, (position = '1')::int as win from f1_results
), sprints as (
    select distinct on (resultid) driverid, raceid, points, 0 as win from f1_sprint_results
), scored as (
    select try_cast(year as integer) as season, round, driverid, points, win
    from (select * from results union all select * from sprints) join f1_races using (raceid)
), rounds as (
    select distinct season, round from scored
), standing as (
    select r.season, r.round, s.driverid, sum(points)::double as points_so_far, sum(win)::bigint as wins_so_far,
           max(s.round) = r.round as took_part
    from rounds r join scored s on s.season is not distinct from r.season and s.round <= r.round
    group by r.season, r.round, s.driverid
), ranked as (
    select *, cast(rank() over (partition by season, round order by points_so_far desc) as integer) as place,
           max(points_so_far) over (partition by season, round) - points_so_far as gap
    from standing
)
select season, round, driverid, forename || ' ' || surname as driver, points_so_far, wins_so_far, place, gap
from ranked left join f1_drivers using (driverid) where took_part
