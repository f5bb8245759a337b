with raw_values as (
    select topic, partition, "offset", decode(value) as v
    from sensor_records
), readings as (
    select topic, partition, "offset", json_extract_string(v, '$.datetime') as datetime,
           json_extract_string(v, '$.track') as track,
           try_cast(json_extract_string(v, '$.' || case topic when 'air_temp' then 'air_temperature'
                    when 'track_temp' then 'track_temperature' else topic end) as double) as measure,
           date_trunc('minute', try_cast(json_extract_string(v, '$.datetime') as timestamp)) as datetime_minute
    from (select topic, partition, "offset", case when json_valid(v) then v end as v from raw_values)
    where (case when json_valid(v) then json_type(v::json) = 'OBJECT' else false end)
), timed as (
    select *, extract(hour from try_cast(datetime as timestamp)) as hour
    from readings where datetime is not null and measure is not null
), usuals as (
    select topic, hour, median(measure) as usual from timed group by topic, hour
), spreads as (
    select t.topic, t.hour, usual, median(abs(measure - usual)) as spread
    from timed t join usuals u on t.topic = u.topic and t.hour is not distinct from u.hour
    group by all
)
select t.topic, partition, "offset", datetime, track, measure, usual, spread
from timed t join spreads s on t.topic = s.topic and t.hour is not distinct from s.hour
where abs(measure - usual) > 5 * spread + 0.000001
