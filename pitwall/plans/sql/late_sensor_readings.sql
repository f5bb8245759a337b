with distinct_rows as (
    select distinct on (topic, partition, "offset") topic, partition, "offset", timestamp, case when (case when json_valid(decode(value)) then json_type(decode(value)::json) = 'OBJECT' else false end) then decode(value) end as v
    from sensor_records
    where topic in ('air_temp', 'track_temp', 'humidity', 'air_pressure')
), readings as (
    select topic, partition, "offset", timestamp,
           json_extract_string(v, '$.datetime') as datetime, json_extract_string(v, '$.track') as track
    from distinct_rows
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end)
      and json_extract_string(v, '$.datetime') is not null
), seen as (
    select *, max(datetime) over (partition by topic order by timestamp, partition, "offset"
                                  rows between unbounded preceding and 1 preceding) as max_seen
    from readings
)
select topic, partition, "offset", datetime, track, max_seen from seen
where max_seen is not null and datetime <= max_seen
