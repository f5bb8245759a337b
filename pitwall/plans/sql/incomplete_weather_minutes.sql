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
), flags as (
    select datetime_minute, track,
           count(*) filter (where topic = 'air_pressure') > 0 as has_air_pressure,
           count(*) filter (where topic = 'air_temp') > 0 as has_air_temp,
           count(*) filter (where topic = 'humidity') > 0 as has_humidity,
           count(*) filter (where topic = 'track_temp') > 0 as has_track_temp
    from readings group by datetime_minute, track
), listed as (
    select datetime_minute, track,
           list_filter(['air_pressure', 'air_temp', 'humidity', 'track_temp'],
                       lambda t, i: not [has_air_pressure, has_air_temp, has_humidity, has_track_temp][i]) as missing
    from flags
)
select datetime_minute, track, missing from listed where len(missing) between 1 and 3
