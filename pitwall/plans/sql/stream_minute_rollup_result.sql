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
), aligned as (
    select datetime_minute, track,
           round(avg(measure) filter (where topic = 'air_temp'), 1) as air_temp,
           round(avg(measure) filter (where topic = 'track_temp'), 1) as track_temp,
           round(avg(measure) filter (where topic = 'humidity'), 1) as humidity,
           round(avg(measure) filter (where topic = 'air_pressure'), 1) as air_pressure
    from readings
    where appended_at <= datetime_minute + interval 1 minute + interval 1 hour
    group by datetime_minute, track
    having count(distinct topic) = 4
)
select md5(strftime(datetime_minute, '%Y-%m-%d %H:%M:%S')
           || '-' || coalesce(track, '_dbt_utils_surrogate_key_null_')) as measurement_key,
       datetime_minute, track, air_temp, track_temp, humidity, air_pressure
from aligned
