with raw_values as (
    select case when (case when json_valid(decode(value)) then json_type(decode(value)::json) = 'OBJECT' else false end)
                then decode(value) end as v
    from sensor_records where topic = 'air_temp'
)
select json_extract_string(v, '$.datetime') as datetime,
       date_trunc('minute', try_cast(json_extract_string(v, '$.datetime') as timestamp)) as datetime_minute,
       json_extract_string(v, '$.track') as track,
       try_cast(json_extract_string(v, '$.air_temperature') as double) as air_temperature
from raw_values where v is not null
