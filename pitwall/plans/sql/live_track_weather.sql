with raw_values as (
    select topic, partition, "offset", timestamp, case when (case when json_valid(decode(value)) then json_type(decode(value)::json) = 'OBJECT' else false end) then decode(value) end as v
    from sensor_records
    where topic in ('air_temp', 'track_temp', 'humidity', 'air_pressure')
), readings as (
    select topic, partition, "offset", timestamp,
           json_extract_string(v, '$.datetime') as datetime,
           json_extract_string(v, '$.track') as track,
           try_cast(json_extract_string(v, '$.' || case topic when 'air_temp' then 'air_temperature'
                    when 'track_temp' then 'track_temperature' else topic end) as double) as measure,
           date_trunc('minute', try_cast(json_extract_string(v, '$.datetime') as timestamp)) as datetime_minute
    from raw_values
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end)
), aligned as (
    select datetime_minute, track,
           round(avg(measure) filter (where topic = 'air_temp'), 1) as air_temp,
           round(avg(measure) filter (where topic = 'track_temp'), 1) as track_temp,
           round(avg(measure) filter (where topic = 'humidity'), 1) as humidity,
           round(avg(measure) filter (where topic = 'air_pressure'), 1) as air_pressure
    from readings
    group by datetime_minute, track
    having count(*) filter (where topic = 'air_temp') > 0
       and count(*) filter (where topic = 'track_temp') > 0
       and count(*) filter (where topic = 'humidity') > 0
       and count(*) filter (where topic = 'air_pressure') > 0
)
select track, datetime_minute, air_temp, track_temp, humidity, air_pressure
from aligned a
where track is not null and datetime_minute = (
    select max(datetime_minute) from aligned b where b.track = a.track)
