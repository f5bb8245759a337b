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
), built as (
    select date_trunc('hour', appended_at) + interval 1 hour as built_at, datetime_minute, track, topic, measure
    from readings
), builds as (
    select distinct built_at, datetime_minute, track from built
), covered as (
    select b.built_at, b.datetime_minute, b.track,
           round(avg(measure) filter (where topic = 'air_temp'), 1) as air_temp,
           round(avg(measure) filter (where topic = 'track_temp'), 1) as track_temp,
           round(avg(measure) filter (where topic = 'humidity'), 1) as humidity,
           round(avg(measure) filter (where topic = 'air_pressure'), 1) as air_pressure
    from builds b join built r
      on r.built_at <= b.built_at and r.datetime_minute is not distinct from b.datetime_minute
     and r.track is not distinct from b.track
    group by b.built_at, b.datetime_minute, b.track
    having count(distinct topic) = 4
)
select built_at, datetime_minute, track,
       case when row_number() over (partition by datetime_minute, track order by built_at) = 1
            then 'new' else 'revised' end as change, air_temp, track_temp, humidity, air_pressure
from covered
