with raw_values as (
    select topic, timestamp::timestamp as appended_at, decode(value) as v
    from sensor_records
), readings as (
    select topic, appended_at, json_extract_string(v, '$.datetime') as datetime,
           json_extract_string(v, '$.track') as track,
           try_cast(json_extract_string(v, '$.' || case topic when 'air_temp' then 'air_temperature'
                    when 'track_temp' then 'track_temperature' else topic end) as double) as measure,
           date_trunc('minute', try_cast(json_extract_string(v, '$.datetime') as timestamp)) as datetime_minute
    from (select topic, appended_at, case when json_valid(v) then v end as v from raw_values)
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end)
), days as (
    select topic, appended_at::date as day, max(datetime) as last_time
    from readings group by all
), day_marks as (
    select topic, day, max(last_time) over w as mark, count(*) over w > 0 as started
    from days window w as (partition by topic order by day rows between unbounded preceding and 1 preceding)
), staged as (
    select r.topic, day, datetime, datetime_minute, track, measure
    from readings r join day_marks m on r.topic = m.topic and r.appended_at::date = m.day
    where not started or (datetime is not null and (mark is null or datetime > mark))
), minutes as (
    select topic, day, max(datetime_minute) as last_minute from staged group by all
), minute_marks as (
    select topic, day, max(last_minute) over w as mark, count(*) over w > 0 as started
    from minutes window w as (partition by topic order by day rows between unbounded preceding and 1 preceding)
)
select 'staging' as layer, topic, datetime, datetime_minute, track, measure from staged
union all
select 'minute' as layer, s.topic, null as datetime, datetime_minute, track, measure
from staged s join minute_marks m on s.topic = m.topic and s.day = m.day
where not started or (datetime_minute is not null and (mark is null or datetime_minute > mark))
