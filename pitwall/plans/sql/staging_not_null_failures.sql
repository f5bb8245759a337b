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
), checks as (
    select 'f1_circuits' as model, 'circuitid' as column_name, count(*) filter (where circuitid is null) as failures from f1_circuits
    union all select 'f1_circuits', 'circuit_name', count(*) filter (where name is null) from f1_circuits
    union all select 'f1_circuits', 'location', count(*) filter (where location is null) from f1_circuits
    union all select 'f1_circuits', 'country', count(*) filter (where country is null) from f1_circuits
    union all select 'f1_constructors', 'constructorid', count(*) filter (where constructorid is null) from f1_constructors
    union all select 'f1_drivers', 'driverid', count(*) filter (where driverid is null) from f1_drivers
    union all select 'f1_races', 'raceid', count(*) filter (where raceid is null) from f1_races
    union all select 'f1_results', 'resultid', count(*) filter (where resultid is null) from f1_results
    union all select 'f1_results', 'raceid', count(*) filter (where raceid is null) from f1_results
    union all select 'f1_status', 'statusid', count(*) filter (where statusid is null) from f1_status
    union all select 'f1_status', 'status', count(*) filter (where status is null) from f1_status
    union all select 'iot_' || t.topic, c.column_name,
        (select count(*) from readings r where r.topic = t.topic and
            case c.column_name when 'datetime_minute' then r.datetime_minute is null
                               when 'track' then r.track is null
                               else r.measure is null end)
    from (values ('air_temp', 'air_temperature'), ('track_temp', 'track_temperature'),
                 ('humidity', 'humidity'), ('air_pressure', 'air_pressure')) t(topic, measure_field),
         lateral (values ('datetime_minute'), ('track'), (t.measure_field)) c(column_name)
)
select model, column_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from checks
