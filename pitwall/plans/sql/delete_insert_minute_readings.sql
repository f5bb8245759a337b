with air as (
    select timestamp, json_extract_string(v, '$.datetime') as datetime,
           date_trunc('minute', try_cast(json_extract_string(v, '$.datetime') as timestamp)) as datetime_minute,
           json_extract_string(v, '$.track') as track,
           try_cast(json_extract_string(v, '$.air_temperature') as double) as air_temperature
    from (select timestamp, case when (case when json_valid(decode(value)) then json_type(decode(value)::json) = 'OBJECT' else false end) then decode(value) end as v from sensor_records where topic = 'air_temp')
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end)
), target as (
    select * from air where timestamp <= timestamptz '2026-03-15 00:00:00+00'
), batch as (
    select * from air where timestamp > timestamptz '2026-03-15 00:00:00+00'
)
select md5(coalesce(strftime(datetime_minute, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(track, '_dbt_utils_surrogate_key_null_')) as measurement_key, datetime_minute, track, air_temperature from target t
where not exists (select 1 from batch b where b.datetime_minute is not distinct from t.datetime_minute
                  and b.track is not distinct from t.track)
union all
select md5(coalesce(strftime(datetime_minute, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(track, '_dbt_utils_surrogate_key_null_')), datetime_minute, track, air_temperature from batch
