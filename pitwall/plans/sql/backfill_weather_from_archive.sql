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
), messages as (
    select json_extract_string(body, '$.Message') as msg
    from (select case when json_valid(body) then body end as body from queue_messages where queue = 'archive')
    where (case when json_valid(body) then json_type(body::json) = 'OBJECT' else false end)
      and json_type(body::json, '$.Message') = 'VARCHAR'
), arrays as (
    select msg from messages where (case when json_valid(msg) then json_type(msg::json) = 'ARRAY' else false end)
), elements as (
    select json_extract(msg, '$[' || i || ']') as e
    from arrays, range(cast(coalesce(json_array_length(msg), 0) as bigint)) t(i)
), named as (
    select e, case when json_exists(e, '$.air_temperature') then 'air_temp'
                   when json_exists(e, '$.track_temperature') then 'track_temp'
                   when json_exists(e, '$.humidity') then 'humidity'
                   when json_exists(e, '$.air_pressure') then 'air_pressure' end as topic
    from elements
), archived as (
    select distinct topic, json_extract_string(e, '$.datetime') as datetime,
           json_extract_string(e, '$.track') as track,
           try_cast(json_extract_string(e, '$.' || case topic when 'air_temp' then 'air_temperature'
                    when 'track_temp' then 'track_temperature' else topic end) as double) as measure
    from named where topic is not null
), recovered as (
    select * from archived a
    where datetime is not null and not exists (
        select 1 from readings r where r.topic = a.topic and r.datetime = a.datetime
                                   and r.track is not distinct from a.track)
), united as (
    select topic, datetime_minute, track, measure, 0 as found from readings
    union all
    select topic, date_trunc('minute', try_cast(datetime as timestamp)), track, measure, 1 from recovered
)
select datetime_minute, track,
           round(avg(measure) filter (where topic = 'air_temp'), 1) as air_temp,
           round(avg(measure) filter (where topic = 'track_temp'), 1) as track_temp,
           round(avg(measure) filter (where topic = 'humidity'), 1) as humidity,
           round(avg(measure) filter (where topic = 'air_pressure'), 1) as air_pressure,
           cast(sum(found) as bigint) as recovered
from united
group by datetime_minute, track
having count(distinct topic) = 4
