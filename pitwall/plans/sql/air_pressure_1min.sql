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
)
select md5(coalesce(strftime(datetime_minute, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')
           || '-' || coalesce(track, '_dbt_utils_surrogate_key_null_')) as measurement_key,
       datetime_minute, track, measure as air_pressure
from readings where topic = 'air_pressure'
