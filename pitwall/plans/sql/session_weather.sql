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
), slots as (
    select raceid, circuitid, 'race' as session, date as d, time as t from f1_races
    union all select raceid, circuitid, 'quali' as session, quali_date as d, quali_time as t from f1_races
    union all select raceid, circuitid, 'fp1' as session, fp1_date as d, fp1_time as t from f1_races
    union all select raceid, circuitid, 'fp2' as session, fp2_date as d, fp2_time as t from f1_races
    union all select raceid, circuitid, 'fp3' as session, fp3_date as d, fp3_time as t from f1_races
), sessions as (
    select raceid, session, circuitref, try_cast(d || ' ' || t as timestamp) as starts_at
    from slots left join f1_circuits using (circuitid)
    where regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and regexp_full_match(t, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
), taken as (
    select topic, track, measure, try_cast(datetime as timestamp) as taken_at from readings
)
select raceid, session, starts_at, count(taken_at) as readings,
       avg(measure) filter (where topic = 'air_temp') as air_temp,
       avg(measure) filter (where topic = 'track_temp') as track_temp,
       avg(measure) filter (where topic = 'humidity') as humidity,
       avg(measure) filter (where topic = 'air_pressure') as air_pressure
from sessions left join taken
  on track = circuitref and taken_at >= starts_at and taken_at < starts_at + interval 2 hours
where starts_at is not null
group by raceid, session, starts_at
